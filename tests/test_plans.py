"""Physical plans: no Cartesian products, no Python outside the fits, pruned scans."""

import pytest

from kpiwright.plans import reports
from tests.conftest import data_dir

REPORTS = ["kpi_daily", "retention_matrix", "cac_new_customers", "check_foreign_keys", "category_revenue_daily",
           "kpi_trends", "current_order_lines", "channel_comparison", "cohort_summary_as_written"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_cartesian_product_or_python(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.01")))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                   "FlatMapGroupsInPandas"):
        assert banned not in plan, f"{name}: {banned}"


def test_kpi_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.kpi_daily(spark, data_dir("sf0.01")))
    order_scans = [line for line in plan.splitlines() if "order_feed.parquet" in line]
    assert order_scans and all("received_at" not in line for line in order_scans)


@pytest.mark.parametrize("name", ["kpi_cac_daily", "monthly_kpis", "new_vs_returning_daily", "kpi_trends",
                                  "cohort_summary", "cohort_summary_as_written"])
def test_reports_build_the_current_orders_once(spark, name):
    def scans(report: str) -> int:
        return _plan(getattr(reports, report)(spark, data_dir("sf0.01"))).count("order_feed.parquet")

    assert scans(name) == scans("kpi_daily")
