"""Market basket analysis over invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.measures import line_totals
from rowtide.operators.joins import lookup_join
from rowtide.workspace import materialize


def compute_basket_size_stats(lines: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact p95 and maximum lines per invoice for each provider.

    Percentiles come from a size histogram to avoid shuffling all of a provider's baskets to one task.
    """
    histogram = (
        lines.filter(F.isnotnull("invoice_id"))
        .groupBy("provider", "invoice_id")
        .agg(*line_totals())
        .groupBy("provider", F.col("lines").alias("size"))
        .agg(F.count("*").alias("baskets"), F.sum("total_quantity").alias("quantity"))
    )
    provider_window = Window.partitionBy("provider")
    basket_count = F.sum("baskets")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("size"))
        )

    return (
        histogram.withColumn(
            "up_to", basket_count.over(provider_window.orderBy("size"))
        )
        .withColumn("all", basket_count.over(provider_window))
        .groupBy("provider")
        .agg(
            basket_count.alias("baskets"),
            (F.sum(F.col("size") * F.col("baskets")) / basket_count).alias(
                "mean_lines"
            ),
            percentile(50).alias("median_lines"),
            percentile(95).alias("p95_lines"),
            F.max("size").alias("max_lines"),
            (F.sum("quantity") / basket_count).alias("mean_quantity"),
        )
    )


def find_frequent_product_pairs(
    lines: DataFrame, min_invoices: int = 3, block_size: int = 64
) -> DataFrame:
    """Return barcode pairs that co-occur on at least ``min_invoices`` invoices, with their lift.

    The result is exact without expanding the largest invoices into pairs. This uses the prefix
    filter from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006): each barcode defers its
    ``min_invoices - 1`` largest invoices, since a frequent pair must also co-occur on an invoice
    that neither barcode defers. Deferred invoices are then only probed for the candidate pairs
    found elsewhere. Invoices of up to ``block_size`` barcodes are too small to be worth deferring.
    The remaining items of larger ones are joined in blocks of that size, distributed across tasks.
    """
    max_deferred = min_invoices - 1
    items = (
        lines.select("invoice_id", F.col("gd_barcode").alias("barcode"))
        .dropna()
        .distinct()
    )
    invoice_sizes = items.groupBy("invoice_id").agg(F.count("*").alias("size"))
    items = materialize(lookup_join(items, invoice_sizes, ["invoice_id"]), "items")
    large_invoice_items = items.filter(F.col("size") > block_size)
    products = materialize(
        _find_frequent_products(items, large_invoice_items, min_invoices), "products"
    )

    invoice = F.struct("size", "invoice_id")
    prefix_items = lookup_join(items, products, ["barcode"]).filter(
        ~F.array_contains("held", invoice)
    )
    pairs = _count_pairs(prefix_items, block_size)
    for side in "ab":
        side_products = products.toDF(*[f"{name}_{side}" for name in products.columns])
        pairs = lookup_join(pairs, side_products, [f"barcode_{side}"])

    # All uncounted shared invoices are in one barcode's deferred list: the one with the lower
    # (size, invoice_id) cutoff, or the one that covers all of its barcode's large invoices.
    cutoff_a = F.get("held_a", max_deferred - 1)
    cutoff_b = F.get("held_b", max_deferred - 1)
    a_covers_uncounted = cutoff_a.isNull() | (cutoff_a <= cutoff_b)
    pairs = pairs.withColumns(
        {
            "held": F.when(a_covers_uncounted, F.col("held_a")).otherwise(
                F.col("held_b")
            )["invoice_id"],
            "barcode": F.when(a_covers_uncounted, F.col("barcode_b")).otherwise(
                F.col("barcode_a")
            ),
        }
    ).filter(F.col("invoices_both") + F.size("held") >= min_invoices)
    item_lookup = large_invoice_items.select(
        "invoice_id", "barcode", F.lit(1).alias("found")
    )
    for position in range(max_deferred):
        probes = pairs.withColumn("invoice_id", F.get("held", position))
        pairs = (
            probes.join(item_lookup, ["invoice_id", "barcode"], "left")
            .withColumn("invoices_both", F.col("invoices_both") + F.zeroifnull("found"))
            .drop("found")
        )

    total_invoices = items.select("invoice_id").distinct().count()
    count_both, count_a, count_b = (
        F.col(f"invoices_{side}") for side in ("both", "a", "b")
    )
    lift = (
        count_both.cast("double") * total_invoices / (count_a.cast("double") * count_b)
    )
    frequent_pairs = pairs.filter(count_both >= min_invoices)
    return frequent_pairs.select(
        "barcode_a", "barcode_b", count_both, count_a, count_b, lift.alias("lift")
    )


def _find_frequent_products(
    items: DataFrame, large_invoice_items: DataFrame, min_invoices: int
) -> DataFrame:
    """Return each frequent barcode's invoice count and deferred invoices (``held``, largest first)."""
    rank_window = Window.partitionBy("barcode").orderBy(
        F.desc("size"), F.desc("invoice_id")
    )
    deferred_invoices = (
        large_invoice_items.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") < min_invoices)
        .groupBy("barcode")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("size", "invoice_id")), asc=False
            ).alias("held")
        )
    )
    return (
        items.groupBy("barcode")
        .agg(F.count("*").alias("invoices"))
        .filter(F.col("invoices") >= min_invoices)
        .join(deferred_invoices, "barcode", "left")
        .withColumn("held", F.coalesce("held", F.array()))
    )


def _count_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Count the invoices shared by each barcode pair, using (invoice, block) as the join key."""
    num_blocks = F.ceil(F.col("size") / block_size)
    left = items.select(
        "invoice_id",
        F.pmod(F.xxhash64("barcode"), num_blocks).alias("block"),
        F.col("barcode").alias("barcode_a"),
    )
    right = items.select(
        "invoice_id",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        F.col("barcode").alias("barcode_b"),
    )
    return (
        left.join(right, ["invoice_id", "block"])
        .filter(F.col("barcode_a") < F.col("barcode_b"))
        .groupBy("barcode_a", "barcode_b")
        .agg(F.count("*").alias("invoices_both"))
    )
