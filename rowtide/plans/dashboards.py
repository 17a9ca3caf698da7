"""Sales metrics for dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.analytics import baskets, categories, maps, totals, trends
from rowtide.analytics.estimates import estimate_distinct_invoices_and_buyers
from rowtide.analytics.forecast import forecast_by_category
from rowtide.jobs.mart import DataMart
from rowtide.operators.latest import get_current_rows, filter_through_batch
from rowtide.operators.spellings import standardize_spellings, build_spelling_mapping
from rowtide.operators.versions import latest_per_key_by_scope
from rowtide.sales import NAME_COLUMNS, SALES
from rowtide.sources.dataset import Dataset
from rowtide.sources.files import write_and_read
from rowtide.workspace import materialize, save_output, scratch_folder

_DIMENSIONS = {
    "product": ["gd_barcode", "gd_name", "gd_cat", "gd_brand"],
    "shop": ["provider", "city", "province", "province_code", "latitude", "longitude"],
}


def current_quantity_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current sale lines by province, directly from the change log."""
    return totals.aggregate_by_province(
        get_current_rows(Dataset(spark, data_dir).changes(), SALES.key)
    )


def sales_restatement(
    spark: SparkSession, data_dir: str, *, reported_batch: int = 144
) -> DataFrame:
    """Return the monthly province totals that have changed since ``reported_batch``."""
    latest_changes = latest_per_key_by_scope(
        Dataset(spark, data_dir).changes(),
        SALES.key,
        ["province", "m_date", "quantity"],
        reported=F.col("batch_id") <= reported_batch,
        current=F.lit(True),
    )
    return totals.find_restated_months(latest_changes)


def star_schema_load_job(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_sees: int = 144,
    output: str | None = None,
) -> DataFrame:
    """Load a sales mart in two increments and return its facts joined to their dimensions."""
    changes = Dataset(spark, data_dir).changes()
    path = output or scratch_folder(spark, "mart")
    increments = filter_through_batch(changes, first_load_sees), changes.filter(
        F.col("batch_id") > first_load_sees
    )
    for load_no, increment in enumerate(increments, start=1):
        mart = DataMart(
            spark, SALES, path, ["invoice_id", "m_date", "quantity"], _DIMENSIONS
        )
        mart.load(increment, load_no)
    return mart.joined()


def conform_spellings_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the spelling mapping and the sales with standardized names, and return the sales."""
    sale_lines = _read_sale_lines(spark, data_dir)
    output_dir = output or scratch_folder(spark, "spellings")
    mapping = build_spelling_mapping(sale_lines, NAME_COLUMNS)
    mapping = write_and_read(mapping, f"{output_dir}/spellings", ["column_name"])
    return write_and_read(
        standardize_spellings(sale_lines, mapping, NAME_COLUMNS), f"{output_dir}/sales"
    )


def sales_rollup_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by city, with province subtotals and a grand total."""
    return totals.rollup_by_location(_read_sale_lines(spark, data_dir))


def sales_cube_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales into a cube over provider, category and year."""
    return totals.cube_by_product(_read_sale_lines(spark, data_dir))


def top_products_per_province(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank the best-selling products in each province."""
    return totals.get_top_products(_read_sale_lines(spark, data_dir), count)


def brand_share_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share and cumulative share of its category."""
    return totals.compute_brand_shares(_read_sale_lines(spark, data_dir))


def sales_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly quantity month over month and year over year."""
    return trends.compute_monthly_trend(_read_sale_lines(spark, data_dir))


def sales_daily_moving_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's daily quantity with seven-day rolling and cumulative totals."""
    return trends.compute_daily_moving_totals(_read_sale_lines(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by month of first purchase."""
    return trends.compute_cohort_retention(_read_sale_lines(spark, data_dir))


def invoice_basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice basket size statistics for each provider."""
    return baskets.compute_basket_size_stats(_read_sale_lines(spark, data_dir))


def product_pair_affinity(
    spark: SparkSession, data_dir: str, *, min_invoices: int = 3
) -> DataFrame:
    """Find product pairs that appear together on at least ``min_invoices`` invoices."""
    return baskets.find_frequent_product_pairs(
        _read_sale_lines(spark, data_dir), min_invoices
    )


def sales_map_grid(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 4
) -> DataFrame:
    """Bin sales into grid cells for a heat map."""
    return maps.aggregate_by_grid_cell(
        _read_sale_lines(spark, data_dir), cells_per_degree
    )


def sales_location_clusters(
    spark: SparkSession, data_dir: str, *, areas: int = 12
) -> DataFrame:
    """Cluster sale locations into trading areas."""
    return maps.cluster_trading_areas(_read_sale_lines(spark, data_dir), areas)


def approx_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoice and buyer counts per province and overall."""
    return estimate_distinct_invoices_and_buyers(_read_sale_lines(spark, data_dir))


def predict_product_category(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a classifier on product names, then predict a category for every name.

    Names whose length is a multiple of five form the ``held_out`` set, used to evaluate accuracy.
    """
    labelled_names = categories.get_most_common_categories(
        _read_sale_lines(spark, data_dir)
    )
    labelled_names = materialize(
        labelled_names.withColumn("held_out", F.length("gd_name") % 5 == 0),
        "product_names",
    )
    model = categories.train_category_model(labelled_names.filter(~F.col("held_out")))
    return categories.predict_categories(
        labelled_names, save_output(model, output, "category_model")
    )


def forecast_daily_quantity(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2023, 3, 1),
    last: date = date(2025, 1, 31),
    horizon: int = 28,
) -> DataFrame:
    """Forecast each category's daily quantity after ``last``, with actuals for comparison."""
    return forecast_by_category(_read_sale_lines(spark, data_dir), first, last, horizon)


def _read_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("replica_rows")
