"""Every query with reference SQL matches DuckDB on the sf0.01 and odd tables."""

import pytest

from backroom.plans import (account_merge, accounts, catalog, edits, imports, loads, quality, quality_changes, sales,
                            support)
from backroom.sources import files, tables
from backroom.streaming import catalog as live_catalog
from backroom.streaming import forms, orders
from compare import assert_same, duck
from shop_data import data_dir

CASES = [
    (m, name) for m, names in [
        (catalog, ["product_catalog", "catalog_page", "category_list", "product_current_state",
                   "product_change_log", "product_gallery", "recommended_products", "category_summary",
                   "stock_position", "primary_image_conflicts", "stock_alerts"]),
        (sales, ["order_current_state", "revenue_stats", "order_history", "member_purchases", "top_spenders",
                 "shipping_backlog", "member_cohorts", "daily_product_sales", "category_revenue_monthly",
                 "best_sellers", "unsold_products", "copurchase_pairs", "order_total_mismatches",
                 "member_lifetime_value", "repeat_purchase_intervals", "member_order_history",
                 "member_recommendations"]),
        (accounts, ["member_center", "admin_dashboard", "member_login_audit", "admin_login_audit",
                    "taken_emails", "resolve_role_ids", "grant_all_permissions", "effective_permissions",
                    "disabled_member_logins", "admin_access_review", "member_region_summary",
                    "inactive_staff_accounts", "login_outcomes_daily"]),
        (support, ["support_queue", "support_history", "support_response_times", "support_inquiry_summary",
                   "support_workload"]),
        (quality, ["null_violations", "size_violations", "primary_key_violations", "unique_violations",
                   "foreign_key_violations", "form_violations", "status_domain_violations",
                   "quality_scorecard"]),
        (loads, ["member_registration", "registration_daily_outcomes", "role_insert_if_absent",
                 "coerce_fields", "image_file_name", "primary_image_flag"]),
        (tables, ["table_scan"]),
        (files, ["upload_reconciliation", "image_store"]),
        (live_catalog, ["catalog_stream"]),
        (edits, ["apply_edits", "suspended_logins"]),
        (account_merge, ["account_merge"]),
        (quality_changes, ["quality_changes"]),
        (imports, ["shop_import"]),
        (forms, ["login_failure_alerts", "hourly_form_traffic", "registration_stream"]),
        (orders, ["order_state_stream"]),
    ] for name in names
]

_cons = {}


def _con(sf):
    if sf not in _cons:
        _cons[sf] = duck(data_dir(sf))
    return _cons[sf]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, module, name, sf):
    df = getattr(module, name)(spark, data_dir(sf))
    assert_same(df, _con(sf), getattr(module, name.upper() + "_SQL"), name)


@pytest.mark.parametrize("category_id,status", [("1", None), (None, "ENABLED"), (" 2 ", " enabled "),
                                                ("abc", None), ("", ""), ("12.5", None)])
def test_catalog_filters_match_sql(spark, category_id, status):
    sf = "sf0.01"
    df = catalog.product_catalog(spark, data_dir(sf), category_id, status)
    ok, cat = catalog.parse_category_arg(category_id)
    where = []
    if ok:
        where.append(f"category_id = {cat}" if cat is not None else "false")
    if status:
        where.append(f"status = '{status.strip().lower()}'")
    sql = f"SELECT * FROM ({catalog.PRODUCT_CATALOG_SQL})" + (" WHERE " + " AND ".join(where) if where else "")
    assert_same(df, _con(sf), sql, "product_catalog filtered")


TIME_CASES = [(sales, "revenue_stats"), (sales, "daily_product_sales"), (sales, "member_cohorts"),
              (sales, "category_revenue_monthly"), (support, "support_history"), (support, "support_response_times"),
              (support, "support_inquiry_summary"), (support, "support_workload"),
              (loads, "registration_daily_outcomes"), (loads, "member_registration"),
              (accounts, "login_outcomes_daily"), (catalog, "product_change_log"),
              (forms, "registration_stream"), (forms, "hourly_form_traffic")]


@pytest.mark.parametrize("module,name", TIME_CASES, ids=[n for _, n in TIME_CASES])
def test_time_queries_ignore_session_zone(spark, module, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = getattr(module, name)(spark, data_dir("sf0.01"))
        assert_same(df, _con("sf0.01"), getattr(module, name.upper() + "_SQL"), name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
