"""DuckDB reference queries for the plans in ``rowtide.plans.dashboards`` with exact results."""

from rowtide.plans.common_sql import LOG_CTES, live, total
from rowtide.sales import NAME_COLUMNS, SALES

_TOTALS = f"count(*) AS lines, {total('quantity')} AS total_quantity"
_MEASURES = f"{_TOTALS}, count(DISTINCT invoice_id) AS invoices"
_MONTH = "CAST(date_trunc('month', m_date) AS DATE)"

CURRENT_QUANTITY_BY_PROVINCE = f"""
WITH {LOG_CTES}
SELECT province, {_MEASURES} FROM {live()} GROUP BY province
"""

SALES_RESTATEMENT = f"""
WITH {LOG_CTES},
versions AS (
    SELECT *, true AS reported FROM {live("changes WHERE batch_id <= 144")}
    UNION ALL
    SELECT *, false FROM {live()})
SELECT province, {_MONTH} AS sale_month,
       count(*) FILTER (reported) AS reported_lines,
       count(*) FILTER (NOT reported) AS current_lines,
       {total("CASE WHEN reported THEN quantity END")} AS reported_quantity,
       {total("CASE WHEN NOT reported THEN quantity END")} AS current_quantity
FROM versions
GROUP BY 1, 2
HAVING reported_lines <> current_lines OR reported_quantity <> current_quantity
"""

SALES_ROLLUP_BY_PLACE = f"""
SELECT 'city' AS level, province, city, {_MEASURES} FROM replica_rows GROUP BY province, city
UNION ALL SELECT 'province', province, NULL, {_MEASURES} FROM replica_rows GROUP BY province
UNION ALL SELECT 'total', NULL, NULL, {_MEASURES} FROM replica_rows
"""

SALES_CUBE_BY_PRODUCT = f"""
SELECT CAST(grouping(provider, gd_cat, sale_year) AS INTEGER) AS all_mask,
       provider, gd_cat, sale_year, {_MEASURES}
FROM (SELECT *, CAST(year(m_date) AS INTEGER) AS sale_year FROM replica_rows)
GROUP BY CUBE (provider, gd_cat, sale_year)
"""

TOP_PRODUCTS_PER_PROVINCE = f"""
WITH products AS (
    SELECT province, gd_barcode, {_TOTALS} FROM replica_rows
    WHERE gd_barcode IS NOT NULL GROUP BY province, gd_barcode)
SELECT province,
       CAST(row_number() OVER (PARTITION BY province ORDER BY total_quantity DESC, gd_barcode)
            AS INTEGER) AS product_rank,
       gd_barcode,
       (SELECT gd_name FROM replica_rows sold
        WHERE sold.province IS NOT DISTINCT FROM products.province
          AND sold.gd_barcode = products.gd_barcode AND gd_name IS NOT NULL
        GROUP BY gd_name ORDER BY count(*) DESC, gd_name LIMIT 1) AS gd_name,
       lines, total_quantity
FROM products
QUALIFY product_rank <= 10
"""

BRAND_SHARE_IN_CATEGORY = f"""
SELECT *, total_quantity / sum(total_quantity) OVER (PARTITION BY gd_cat) AS share,
       sum(total_quantity) OVER (PARTITION BY gd_cat
                                 ORDER BY total_quantity DESC, gd_brand NULLS LAST)
           / sum(total_quantity) OVER (PARTITION BY gd_cat) AS cumulative_share
FROM (SELECT gd_cat, gd_brand, {total("quantity")} AS total_quantity FROM replica_rows
      WHERE quantity > 0 GROUP BY gd_cat, gd_brand)
"""

SALES_MONTHLY_TREND = f"""
WITH monthly AS (
    SELECT gd_cat, {_MONTH} AS sale_month, {total("quantity")} AS total_quantity
    FROM replica_rows WHERE m_date IS NOT NULL GROUP BY 1, 2),
paired AS (
    SELECT monthly.*, other.total_quantity AS sold, other.sale_month AS sold_in,
           date_diff('month', other.sale_month, monthly.sale_month) AS ago
    FROM monthly JOIN monthly other ON monthly.gd_cat IS NOT DISTINCT FROM other.gd_cat)
SELECT gd_cat, sale_month, total_quantity,
       max(sold) FILTER (ago = 1) AS previous_month_quantity,
       max(sold) FILTER (ago = 12) AS previous_year_quantity,
       {total("CASE WHEN ago >= 0 AND year(sold_in) = year(sale_month) THEN sold END")}
           AS year_to_date,
       CASE WHEN previous_year_quantity > 0 THEN total_quantity / previous_year_quantity END
           AS year_ratio
FROM paired
GROUP BY gd_cat, sale_month, total_quantity
"""

SALES_DAILY_MOVING_TOTAL = f"""
WITH daily AS (
    SELECT provider, m_date, {_TOTALS} FROM replica_rows
    WHERE m_date IS NOT NULL GROUP BY provider, m_date),
weekly AS (
    SELECT daily.*, {total("sold.quantity")} AS quantity_7d,
           count(DISTINCT sold.invoice_id) AS invoices_7d
    FROM daily JOIN replica_rows sold ON sold.provider IS NOT DISTINCT FROM daily.provider
     AND sold.m_date BETWEEN daily.m_date - 6 AND daily.m_date
    GROUP BY ALL)
SELECT *, CAST(sum(total_quantity) OVER (PARTITION BY provider ORDER BY m_date) AS BIGINT)
              AS running_quantity
FROM weekly
"""

BUYER_COHORT_RETENTION = f"""
WITH visits AS (
    SELECT ncode_masked AS buyer, {_MONTH} AS sale_month,
           min({_MONTH}) OVER (PARTITION BY ncode_masked) AS cohort_month
    FROM replica_rows WHERE ncode_masked <> '' AND m_date IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM visits GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, sale_month) AS INTEGER) AS months_since,
       count(DISTINCT buyer) AS active_buyers, cohort_size,
       active_buyers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

INVOICE_BASKET_SIZES = f"""
SELECT provider, count(*) AS baskets, avg(lines) AS mean_lines,
       list_sort(list(lines))[(count(*) * 50 + 99) // 100] AS median_lines,
       list_sort(list(lines))[(count(*) * 95 + 99) // 100] AS p95_lines,
       max(lines) AS max_lines, avg(total_quantity) AS mean_quantity
FROM (SELECT provider, {_TOTALS} FROM replica_rows
      WHERE invoice_id IS NOT NULL GROUP BY provider, invoice_id)
GROUP BY provider
"""

PRODUCT_PAIR_AFFINITY = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY gd_barcode) AS invoices
    FROM (SELECT DISTINCT invoice_id, gd_barcode FROM replica_rows
          WHERE invoice_id IS NOT NULL AND gd_barcode IS NOT NULL))
SELECT a.gd_barcode AS barcode_a, b.gd_barcode AS barcode_b, count(*) AS invoices_both,
       a.invoices AS invoices_a, b.invoices AS invoices_b,
       count(*) * (SELECT count(DISTINCT invoice_id) FROM items) / (a.invoices * b.invoices) AS lift
FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.gd_barcode < b.gd_barcode
GROUP BY a.gd_barcode, b.gd_barcode, a.invoices, b.invoices
HAVING count(*) >= 3
"""

SALES_MAP_GRID = f"""
SELECT CAST(floor(latitude * 4) AS INTEGER) AS cell_lat,
       CAST(floor(longitude * 4) AS INTEGER) AS cell_lon,
       {_TOTALS}, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM replica_rows
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2
"""


def _standard(column: str) -> str:
    normalized = f"lower(nfc_normalize(trim({column}, ' ')))"
    return f"first({column}) OVER (PARTITION BY {normalized} ORDER BY {column}_rows DESC, {column})"


CONFORM_SPELLINGS_JOB = f"""
SELECT {", ".join(f"{_standard(n)} AS {n}" if n in NAME_COLUMNS else n for n in SALES.columns)},
       last_updated,
       {" + ".join(f"CAST({n} IS DISTINCT FROM {_standard(n)} AS INT)" for n in NAME_COLUMNS)}
           AS respelled
FROM (SELECT *, {", ".join(f"count(*) OVER (PARTITION BY {n}) AS {n}_rows" for n in NAME_COLUMNS)}
      FROM replica_rows)
"""
