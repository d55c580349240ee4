"""Tests for accessing shop tables through a catalog and JDBC."""

import pytest

from tests.support import assert_same_rows, collect_dicts, run_statement
from tillbook.sources.catalog import Warehouse
from tillbook.sources.store import read_shop


@pytest.fixture(scope="module")
def warehouse(spark, dirty_folder, tmp_path_factory) -> Warehouse:
    populated = Warehouse(
        spark.newSession(), "filled", str(tmp_path_factory.mktemp("it's here"))
    )
    populated.set_up()
    populated.append(read_shop(populated.spark, dirty_folder))
    populated.spark.sql("USE filled")
    return populated


def run_without_rank_columns(folder: str, name: str) -> list[dict]:
    rows = run_statement(folder, name)
    return [
        {key: row[key] for key in row.keys() - {"rank_no", "item_no"}} for row in rows
    ]


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        ("suppliers_inventory_summary_view", "suppliers_ranked"),
        ("products_revenue_by_category_view", "top_products_by_category"),
        ("customer_transaction_lines_view", "customer_transaction_lines"),
        ("customer_totals_view", "customer_totals"),
        ("sp_get_suppliers_inventory_summary()", "suppliers_ranked"),
    ],
)
def test_reports_include_rows_appended_after_setup(
    warehouse, dirty_folder, report, statement
):
    rows = collect_dicts(warehouse.spark.sql(f"SELECT * FROM {report}"))
    assert_same_rows(rows, run_without_rank_columns(dirty_folder, statement))


@pytest.mark.parametrize("category", ["Ada", "O'Neil\\", "' OR '' = '"])
def test_category_argument_is_safe_from_sql_injection(
    warehouse, dirty_folder, category
):
    query = "SELECT * FROM sp_get_products_revenue_by_category(?)"
    products = run_without_rank_columns(dirty_folder, "top_products_by_category")
    expected = [row for row in products if row["category_name"] == category]
    assert_same_rows(
        collect_dicts(warehouse.spark.sql(query, args=[category])), expected
    )


def test_cleared_tables_can_be_reloaded(spark, dirty_folder, tmp_path):
    reused = Warehouse(spark, "reused", str(tmp_path))
    shop = read_shop(spark, dirty_folder)
    reused.set_up()
    reused.append(shop)
    reused.clear()
    reused.append(shop)
    assert reused.shop().line.count() == shop.line.count()
