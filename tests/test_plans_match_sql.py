"""Tests that plans match their reference SQL on valid, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowtide.plans.index import all_plans
from tests.support import assert_same_rows, rows_of, run_sql, get_reference_sql

EXACT_PLANS = {
    name: plan for name, plan in all_plans().items() if get_reference_sql(plan)
}


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run the selected plans four at a time, as one plan leaves most cores idle on small data."""
    cases = [
        case for case in request.session.items if case.obj is test_plan_matches_its_sql
    ]
    plans = dict.fromkeys(case.callspec.params["plan"] for case in cases)
    pool = ThreadPoolExecutor(4)
    yield {
        plan: pool.submit(lambda fn: rows_of(fn(spark, data_dir)), plan)
        for plan in plans
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", EXACT_PLANS.values(), ids=EXACT_PLANS)
def test_plan_matches_its_sql(runs, plan, data_dir):
    assert_same_rows(runs[plan].result(), run_sql(data_dir, get_reference_sql(plan)))


def test_only_plans_without_exact_results_lack_reference_sql():
    assert set(all_plans()) - set(EXACT_PLANS) == {
        "approx_commit_latency",
        "approx_distinct_invoices",
        "approx_hot_keys",
        "approx_missing_keys",
        "approx_rolling_changed_keys",
        "audit_sample_by_province",
        "bucketed_replica_write",
        "forecast_daily_quantity",
        "predict_product_category",
        "sales_location_clusters",
        "sql_time_travel_job",
        "star_schema_load_job",
        "stream_replicate_job",
    }
