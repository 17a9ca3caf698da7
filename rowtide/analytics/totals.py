"""Totals and rankings of sale lines by location and product. Strings are compared as stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.measures import line_totals, total
from rowtide.operators.ordered import SlicedWindow, sum_after, sum_before
from rowtide.workspace import materialize


def aggregate_by_province(lines: DataFrame) -> DataFrame:
    """Compute the line count, total quantity and distinct invoice count per province."""
    return lines.groupBy("province").agg(*line_totals(), _count_distinct_invoices())


def rollup_by_location(lines: DataFrame) -> DataFrame:
    """Compute city, province and grand totals. ``level`` distinguishes subtotals from null locations."""
    level = F.when(F.grouping("province") == 1, "total").when(
        F.grouping("city") == 1, "province"
    )
    return (
        with_grand_total_placeholder(lines)
        .rollup("province", "city")
        .agg(level.otherwise("city").alias("level"), *_subtotal_aggs())
        .filter((F.col("lines") > 0) | (F.col("level") == "total"))
        .select("level", "province", "city", "lines", "total_quantity", "invoices")
    )


def cube_by_product(lines: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of provider, category and year.

    ``all_mask`` is a bitmask of the rolled-up dimensions: provider = 4, category = 2, year = 1.
    """
    dimensions = ["provider", "gd_cat", "sale_year"]
    return (
        with_grand_total_placeholder(lines.withColumn("sale_year", F.year("m_date")))
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("all_mask"), *_subtotal_aggs())
        .filter((F.col("lines") > 0) | (F.col("all_mask") == 0b111))
        .select("all_mask", *dimensions, "lines", "total_quantity", "invoices")
    )


def get_top_products(lines: DataFrame, count: int) -> DataFrame:
    """Return each province's top ``count`` barcodes by quantity, with their most common name there."""
    name_sort_key = F.when(F.isnotnull("gd_name"), F.struct(-F.col("lines"), "gd_name"))
    products = (
        lines.filter(F.isnotnull("gd_barcode"))
        .groupBy("province", "gd_barcode", "gd_name")
        .agg(*line_totals())
        .groupBy("province", "gd_barcode")
        .agg(
            F.min(name_sort_key)["gd_name"].alias("gd_name"),
            F.sum("lines").alias("lines"),
            F.sum("total_quantity").alias("total_quantity"),
        )
    )
    rank_window = Window.partitionBy("province").orderBy(
        F.desc("total_quantity"), "gd_barcode"
    )
    return (
        products.withColumn("product_rank", F.row_number().over(rank_window))
        .filter(F.col("product_rank") <= count)
        .select(
            "province",
            "product_rank",
            "gd_barcode",
            "gd_name",
            "lines",
            "total_quantity",
        )
    )


def compute_brand_shares(lines: DataFrame) -> DataFrame:
    """Compute each brand's share of category units sold, and the cumulative share by sales rank."""
    quantity = F.col("total_quantity")
    sort_keys = {"negated": -quantity, "unnamed": F.isnull("gd_brand")}
    brands = (
        lines.filter(F.col("quantity") > 0)
        .groupBy("gd_cat", "gd_brand")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    brands = materialize(brands, "brands").withColumns(sort_keys)
    ranked = SlicedWindow.fit(brands, ["gd_cat"], [*sort_keys, "gd_brand"]).annotate(
        brands, above=sum_before(quantity), below=sum_after(quantity)
    )
    running_total = F.col("above") + quantity
    category_total = running_total + F.col("below")
    shares = (quantity / category_total).alias("share"), (
        running_total / category_total
    ).alias("cumulative_share")
    return ranked.select("gd_cat", "gd_brand", quantity, *shares)


def find_restated_months(latest_changes: DataFrame) -> DataFrame:
    """Return the province-months whose reported and current totals differ.

    ``latest_changes`` has a ``reported`` and a ``current`` struct per key, with ``op``,
    ``province``, ``m_date`` and ``quantity``.
    """
    versions = latest_changes.unpivot([], ["reported", "current"], "version", "line")
    is_reported = F.col("version") == "reported"
    quantity = F.col("line.quantity")
    return (
        versions.filter(F.col("line.op") != "d")
        .groupBy("line.province", F.trunc("line.m_date", "month").alias("sale_month"))
        .agg(
            F.count_if(is_reported).alias("reported_lines"),
            F.count_if(~is_reported).alias("current_lines"),
            total(F.when(is_reported, quantity)).alias("reported_quantity"),
            total(F.when(~is_reported, quantity)).alias("current_quantity"),
        )
        .filter(
            "reported_lines <> current_lines OR reported_quantity <> current_quantity"
        )
    )


def with_grand_total_placeholder(lines: DataFrame) -> DataFrame:
    """Add a weight column ``lines`` = 1 and append a placeholder row of nulls with weight 0.

    Spark rollups return no rows for empty input. The placeholder guarantees a grand total row.
    """
    placeholder = lines.sparkSession.sql("SELECT 0 AS lines")
    return lines.withColumn("lines", F.lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )


def _subtotal_aggs() -> list[Column]:
    return [
        F.sum("lines").alias("lines"),
        total("quantity").alias("total_quantity"),
        _count_distinct_invoices(),
    ]


def _count_distinct_invoices() -> Column:
    return F.count_distinct("invoice_id").alias("invoices")
