"""Tests for query plan properties that affect performance at scale."""

import re

import pytest

from tillbook.operators.joins import join_lookup
from tillbook.queries.directory import discover_queries
from tillbook.sources.store import read_shop


@pytest.fixture
def plan(spark, sample_root, capsys):
    """Return a function that explains a query, using many input splits to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "128")

    def explain(name: str) -> str:
        discover_queries()[name](session, str(sample_root / "sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def test_join_key_filter_is_pushed_down_to_both_scans(spark, sample_root, capsys):
    shop = read_shop(spark, str(sample_root / "sf0.001"))
    join_lookup(shop.line, shop.sale, "sale", "transaction_id").filter(
        "transaction_id = 'X'"
    ).explain("formatted")
    plan_text = capsys.readouterr().out
    assert "EqualTo(sale,X)" in plan_text and "EqualTo(transaction_id,X)" in plan_text
