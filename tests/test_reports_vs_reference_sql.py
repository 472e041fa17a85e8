"""Every SQL-expressible report equals its independent reference SQL (DuckDB)."""

import pytest

from kpiwright.plans import reference_sql as S
from kpiwright.plans import reports as R
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "current_orders": S.CURRENT_ORDERS,
    "current_order_lines": S.CURRENT_ORDER_LINES,
    "current_spend": S.CURRENT_SPEND_WITH_CHANNEL_IDS,
    "customer_dimension": S.CUSTOMER_DIMENSION,
    "channel_dimension": S.CHANNEL_DIMENSION,
    "product_dimension": S.PRODUCTS_FROM_LINES,
    "customers_inserted_after": S.CUSTOMERS_INSERTED_AFTER_2023,
    "customers_with_backfilled_hash": S.CUSTOMERS_WITH_BACKFILLED_HASH,
    "delivery_report": S.DELIVERY_REPORT,
    "kpi_daily": S.KPI_DAILY,
    "kpi_daily_by_country": S.KPI_DAILY_BY_COUNTRY,
    "cac_new_customers": S.CAC_NEW_CUSTOMERS,
    "cac_new_customers_as_written": S.CAC_NEW_CUSTOMERS_FANNED_OUT,
    "cac_active_customers": S.CAC_ACTIVE_CUSTOMERS,
    "cac_active_customers_as_written": S.CAC_ACTIVE_CUSTOMERS_SPEND_AS_CAC,
    "kpi_cac_daily": S.KPI_CAC_SUMMARY,
    "daily_summary": S.DAILY_SUMMARY,
    "monthly_kpis": S.MONTHLY_KPIS,
    "new_vs_returning_daily": S.NEW_VS_RETURNING_DAILY,
    "roi_daily": S.ROI_DAILY,
    "kpi_trends": S.KPI_TRENDS,
    "customer_firsts": S.CUSTOMER_FIRSTS,
    "customer_activity": S.CUSTOMER_ACTIVITY,
    "ltv_monthly": S.LTV_MONTHLY,
    "customer_ltv": S.CUSTOMER_LTV,
    "retention_matrix": S.RETENTION_MATRIX,
    "retention_matrix_as_written": S.RETENTION_MATRIX_WRAPPED,
    "retention_by_country": S.RETENTION_BY_COUNTRY,
    "cohort_ltv": S.COHORT_LTV,
    "cohort_ltv_by_country": S.COHORT_LTV_BY_COUNTRY,
    "ltv_curve": S.LTV_CURVE,
    "cohort_summary": S.COHORT_SUMMARY,
    "cohort_summary_as_written": S.COHORT_SUMMARY_FANNED_OUT,
    "category_revenue_daily": S.CATEGORY_REVENUE_DAILY,
    "product_monthly_sales": S.PRODUCT_MONTHLY_SALES,
    "top_products_monthly": S.TOP_PRODUCTS_MONTHLY,
    "check_order_totals": S.CHECK_ORDER_TOTALS,
    "check_orphan_orders": S.CHECK_ORPHAN_ORDERS,
    "check_orphan_lines": S.CHECK_ORPHAN_LINES,
    "check_negative_orders": S.CHECK_NEGATIVE_ORDERS,
    "check_negative_spend": S.CHECK_NEGATIVE_SPEND,
    "check_row_rules": S.CHECK_ROW_RULES,
    "check_unique_keys": S.CHECK_UNIQUE_KEYS,
    "check_foreign_keys": S.CHECK_FOREIGN_KEYS,
    "quality_report": S.QUALITY_REPORT,
    "rejected_delivery_rows": S.REJECTED_DELIVERY_ROWS,
    "conversion_daily": S.CONVERSION_DAILY,
    "channel_comparison": S.CHANNEL_COMPARISON,
    "late_arrivals_daily": S.LATE_ARRIVALS_DAILY,
    "repeat_purchase_by_cohort": S.REPEAT_PURCHASE_BY_COHORT,
    "acquisition_payback_monthly": S.ACQUISITION_PAYBACK_MONTHLY,
    "delivery_fate_daily": S.DELIVERY_FATE_DAILY,
    "channel_returns_monthly": S.CHANNEL_RETURNS_MONTHLY,
    "shop_conversion_daily": S.SHOP_CONVERSION_DAILY,
    "customer_rfm_scores": S.CUSTOMER_RFM_SCORES,
    "revenue_bridge_monthly": S.REVENUE_BRIDGE_MONTHLY,
    "kpi_cube_monthly": S.KPI_CUBE_MONTHLY,
    "products_bought_together": S.PRODUCTS_BOUGHT_TOGETHER,
    "restated_revenue_daily": S.RESTATED_REVENUE_DAILY,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name):
    root = data_dir("sf0.01")
    assert_same_rows(getattr(R, name)(spark, root), CASES[name], root)


@pytest.mark.parametrize("name", ["current_orders", "current_order_lines", "kpi_daily", "retention_matrix",
                                  "rejected_delivery_rows", "check_unique_keys", "cohort_ltv", "channel_returns_monthly",
                                  "shop_conversion_daily", "customer_rfm_scores", "revenue_bridge_monthly", "kpi_cube_monthly",
                                  "products_bought_together", "restated_revenue_daily", "delivery_fate_daily"])
def test_report_matches_reference_sql_on_odd_rows(spark, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    root = data_dir("odd")
    assert_same_rows(getattr(R, name)(spark, root), CASES[name], root)
