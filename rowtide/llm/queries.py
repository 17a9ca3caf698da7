"""Entry points that run each operator with production settings, given ``(spark, data_dir)``.

``data_dir`` holds Parquet tables named ``<table>.parquet``: ``documents`` (doc_id, text),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Large outputs
such as text, token ids and archives are reported as sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.decontamination import find_contamination, split_items
from rowtide.llm.extraction import extract_main_text
from rowtide.llm.language_model import score_documents
from rowtide.llm.neighbours import find_nearest_neighbours
from rowtide.llm.packing import SequenceLimits, pack_conversations, pack_documents
from rowtide.llm.repeats import remove_repeats
from rowtide.llm.simhash import find_near_duplicates
from rowtide.llm.tasks import checkpoint
from rowtide.llm.token_counts import count_tokens
from rowtide.llm.toxicity import fit_toxicity, score_toxicity
from rowtide.llm.warc import read_archives, write_archives
from rowtide.operators.joins import lookup_join
from rowtide.workspace import scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Return a predicate for the held-out fold, based on a deterministic hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``folder`` (scratch by default) and report the records read back.

    Revisit records get their payload size, digest and ``refers_to`` from the original response.
    """
    folder = folder or f"{scratch_folder(spark, 'warc')}/archives"
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias("holder"),
    )
    records = checkpoint(records, "records")
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.filter("record_type = 'response'").select(
        "holder", F.col("page_id").alias("response"), *payload_cols
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response")).alias(
        "refers_to"
    )
    resolved = lookup_join(records.drop(*payload_cols), responses, ["holder"], "left")
    return resolved.select("page_id", *payload_cols, "record_type", refers_to)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's position."""
    return build_packing_report(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def build_packing_report(pieces: DataFrame) -> DataFrame:
    """Return packed document pieces with a token id checksum, omitting the all-true loss mask."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack conversations with limits of 2,048 tokens, 8 segments and 1,536 assistant tokens."""
    limits = SequenceLimits(tokens=2048, segments=8, loss_tokens=1536)
    pieces = pack_conversations(read_table(spark, data_dir, "conversations"), limits)
    placement_cols = [
        "start",
        "length",
        "loss_tokens",
        "example_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.select(
        "conv_id", "part", *placement_cols, F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = 512
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), 4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for embeddings whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages; return each document's word counts and retained-text digest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeats(documents, window=50)
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "
    )
    cleaned = deduplicated.select(
        "doc_id", "n_removed", F.trim(normalised_text).alias("kept")
    )
    n_spaces = F.octet_length("kept") - F.octet_length(F.replace("kept", F.lit(" ")))
    n_retained = F.when(F.col("kept") == "", 0).otherwise(n_spaces + 1)
    n_words = (F.col("n_removed") + n_retained).alias("n_words")
    return cleaned.select(
        "doc_id", n_words, "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), ~held_out(7), order=3
    )
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *metric_cols)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contaminated document and benchmark item, with the overlap size."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    return find_contamination(read_table(spark, data_dir, "documents"), items)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out(4).alias("held_out"), "score", predicted)
