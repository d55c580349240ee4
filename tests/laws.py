"""Invariant checks for queries that have no single exact expected result."""

import re
from collections import Counter, defaultdict

import numpy as np

from tests.support import assert_same_rows, run_sql, run_statement

_APPROX_COUNT_COLUMNS = {
    "approx_customers": "customer_email",
    "approx_sales": "transaction_id",
    "approx_products": "product_sku",
    "approx_suppliers": "supplier_email",
}


def _get_buyers(data_dir: str) -> list[dict]:
    return [
        row
        for row in run_statement(data_dir, "customer_totals")
        if row["total_transactions"]
    ]


def ledger_distinct_counts_approx(data_dir: str, rows: list[dict]) -> None:
    scopes = defaultdict(list, {("all", ""): run_statement(data_dir, "usable_ledger")})
    for line in scopes["all", ""]:
        scopes["category", line["product_category"]].append(line)
    assert sorted((row["scope"], row["category_name"]) for row in rows) == sorted(
        scopes
    )
    for row in rows:
        lines = scopes[row["scope"], row["category_name"]]
        assert row["line_count"] == len(lines)
        for approx_col, key_col in _APPROX_COUNT_COLUMNS.items():
            exact_count = len({line[key_col] for line in lines})
            assert abs(row[approx_col] - exact_count) <= max(2, 0.05 * exact_count)


def customer_spend_quantiles(data_dir: str, rows: list[dict]) -> None:
    buyers = _get_buyers(data_dir)
    n_buyers = len(buyers)
    assert len(rows) == (15 if n_buyers else 0)
    assert len({(row["measure"], row["percentile"]) for row in rows}) == len(rows)
    for row in rows:
        values, threshold = [buyer[row["measure"]] for buyer in buyers], row[
            "threshold"
        ]
        assert row["buyers"] == n_buyers and threshold in values
        rank = n_buyers * row["percentile"] / 100
        tolerance = n_buyers * 0.005 + 1
        assert sum(value < threshold for value in values) <= rank + tolerance
        assert sum(value <= threshold for value in values) >= rank - tolerance


def _best_kmeans_inertia(points: np.ndarray, n_clusters: int) -> float:
    """Return the lowest inertia (sum of squared distances) over random k-means restarts."""
    rng = np.random.default_rng(1)
    unique_points = np.unique(points, axis=0)
    inertias = []
    for _ in range(30):
        centroids = rng.choice(unique_points, n_clusters, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == n].mean(0) for n in np.unique(labels)]
            )
        inertias.append(((points[:, None] - centroids) ** 2).sum(2).min(1).sum())
    return min(inertias)


def customer_segments(data_dir: str, rows: list[dict]) -> None:
    columns = ("customer_id", "total_transactions", "total_spent")
    assert_same_rows(
        *[
            [{c: r[c] for c in columns} for r in records]
            for records in (rows, _get_buyers(data_dir))
        ]
    )
    if not rows:
        return
    raw = np.log1p(
        [[row["total_transactions"], max(float(row["total_spent"]), 0)] for row in rows]
    )
    points = (raw - raw.mean(0)) / np.where(np.ptp(raw, axis=0) > 0, raw.std(0), np.inf)
    segments = np.array([row["segment"] - 1 for row in rows])
    n_clusters = min(4, len(np.unique(points, axis=0)))
    assert set(segments) == set(range(n_clusters))
    assert len(np.unique(np.c_[points, segments], axis=0)) == len(
        np.unique(points, axis=0)
    )
    centroids = np.array([points[segments == n].mean(0) for n in range(n_clusters)])
    assert (np.diff(centroids[:, 1]) >= -1e-12).all()
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert (assigned_distances <= distances.min(1) + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 1.1 * _best_kmeans_inertia(points, n_clusters) + 1e-12
    )


def address_cleanup(data_dir: str, rows: list[dict]) -> None:
    raw_rows = run_sql(
        data_dir, "SELECT customer_email, customer_address FROM ledger_rows"
    )
    trimmed = [
        [(value or "").strip(" \t") for value in row.values()] for row in raw_rows
    ]
    expected = Counter(
        (email.lower(), address) for email, address in trimmed if email and address
    )
    assert len(rows) == len(expected)
    assert {
        (r["customer_email"], r["customer_address"]): r["row_count"] for r in rows
    } == expected
    addresses_by_email = defaultdict(set)
    for row in rows:
        addresses_by_email[row["customer_email"]].add(
            (row["address_no"], row["clean_address"])
        )
    cleaned_by_key = defaultdict(set)
    for row in rows:
        assert not re.search(r",|\s\s", row["clean_address"])
        normalized = " ".join(row["customer_address"].replace(",", " ").split())
        cleaned_by_key[row["customer_email"], normalized].add(row["clean_address"])
    assert all(len(cleaned) == 1 for cleaned in cleaned_by_key.values())
    for addresses in addresses_by_email.values():
        assert sorted(number for number, _ in addresses) == list(
            range(1, len(addresses) + 1)
        )
