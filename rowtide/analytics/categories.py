"""Predict a product's category from its name, for sale lines with a missing category.

Each word in a name votes for the categories it appeared in. A vote is the square of the word's
smoothed share in that category, so one discriminative word such as "shampoo" outweighs several
generic ones such as "fresh". The model is a table of votes and scoring is a join, so neither the
vocabulary nor the number of categories is limited by one machine's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.joins import lookup_join

# Votes are scaled to integers up to this value so that totals do not depend on summation order.
_VOTE_SCALE = 1_000_000


def get_most_common_categories(lines: DataFrame) -> DataFrame:
    """Return the most frequent category for each ``gd_name`` as ``known_cat``."""
    counts = lines.filter(F.isnotnull("gd_name")).groupBy("gd_name", "gd_cat").count()
    return counts.groupBy("gd_name").agg(
        _argmax_label("gd_cat", "count").alias("known_cat")
    )


def train_category_model(product_names: DataFrame) -> DataFrame:
    """Train a table of ``word``, ``category`` and ``vote`` from ``gd_name`` and ``known_cat``.

    The row with a null word holds the most common category, the fallback for names with no known word.
    """
    labelled = product_names.filter(F.isnotnull("known_cat")).withColumnRenamed(
        "known_cat", "category"
    )
    counts = labelled.select(_words(), "category").groupBy("word", "category").count()
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("seen"))
    share = F.col("count") / (F.col("seen") + 1)
    votes = counts.join(word_totals, "word").select(
        "word", "category", F.ceil(share * share * _VOTE_SCALE).alias("vote")
    )
    category_counts = labelled.groupBy("category").count()
    fallback = category_counts.agg(_argmax_label("category", "count").alias("category"))
    return votes.unionByName(fallback, allowMissingColumns=True)


def predict_categories(product_names: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted_cat`` column. Input rows must be unique by ``gd_name``."""
    fallback_category = model.filter(F.isnull("word")).first().category
    predictions = (
        lookup_join(product_names.select("gd_name", _words()), model, ["word"])
        .groupBy("gd_name", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("gd_name")
        .agg(_argmax_label("category", "votes").alias("predicted_cat"))
    )
    return product_names.join(predictions, "gd_name", "left").withColumn(
        "predicted_cat", F.coalesce("predicted_cat", F.lit(fallback_category))
    )


def _words() -> Column:
    words = F.regexp_extract_all(F.lower("gd_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.explode(F.array_distinct(words)).alias("word")


def _argmax_label(label_col: str, score_col: str) -> Column:
    """Return the non-null label with the highest score, breaking ties by the smallest label."""
    return F.min(
        F.when(F.isnotnull(label_col), F.struct(-F.col(score_col), label_col))
    )[label_col]
