"""Test address cleanup and customer segmentation on synthetic data with known ground truth."""

import random
from decimal import Decimal

import pytest

from tests.support import create_df, table, collect_sorted_tuples
from tillbook.operators.addresses import clean_addresses
from tillbook.operators.segments import SegmentModel, fit_segment_model

STREETS = ["Road", "Lane", "Terrace", "Passage", "Quay"]
CITIES = ["Linith", "Zavith", "Drárith", "Port Mareth", "Tonemb", "Kuleth"]
BUYERS_SCHEMA = "total_transactions long, total_spent decimal(38,3)"


def run_address_cleanup(spark, rows: list[tuple[str, str]]) -> dict:
    ledger = [
        {
            "seq": n,
            "transaction_id": str(n),
            "customer_email": email,
            "customer_address": address,
        }
        for n, (email, address) in enumerate(rows)
    ]
    cleaned_df = clean_addresses(table(spark, "ledger_rows", ledger))
    return {
        (row.customer_email, row.customer_address): row.clean_address
        for row in cleaned_df.collect()
    }


def corrupt_address(rng: random.Random, address: str) -> str:
    pos = rng.randrange(1, len(address) - 2)
    typos = [
        address[:pos] + address[pos + 1 :],
        address[: pos + 1] + address[pos:],
        address[:pos] + address[pos + 1] + address[pos] + address[pos + 2 :],
    ]
    return rng.choice(
        [
            *typos,
            address.upper(),
            address.replace(" No", ", No"),
            f"ring twice; {address}",
        ]
    )


def test_restores_most_corrupted_addresses_and_preserves_address_changes(spark):
    rng, rows, expected = random.Random(8), [], {}
    for email in map(str, range(400)):
        for _ in range(rng.choice([1, 1, 2])):
            street = rng.choice(STREETS)
            city = rng.choice(CITIES)
            address = f"{street} {rng.randint(1, 90)} No. {rng.randint(1, 400)} {city}"
            for raw_address in [corrupt_address(rng, address), address, address]:
                rows.append((email, raw_address))
                expected[email, raw_address] = address
    cleaned = run_address_cleanup(spark, rows)
    corrupted = [key for key, address in expected.items() if key[1] != address]
    assert sum(cleaned[key] == expected[key] for key in corrupted) >= 0.98 * len(
        corrupted
    )
    assert all(
        cleaned[key] == address
        for key, address in expected.items()
        if key[1] == address
    )


def test_corrects_repeated_typo_and_preserves_similar_addresses(spark):
    other_customers = [(f"other{n}", f"Road {n} No. 1 Linith") for n in range(5)]
    repeated_typo = [("a", "Raod 5 No. 7 Linith")] * 3 + [("a", "Road 5 No. 7 Linith")]
    similar_addresses = [
        ("b", "Road 5 No. 7 Linith"),
        ("b", "Road 5 No. 8 Linith"),
        ("b", "Road 5 No. 7 Zavoln"),
    ]
    same_street = [("c", "Road 5 No. 7 Linith")] * 2 + [
        ("c", "Road 5 No. 77 Linith")
    ] * 2
    cleaned = run_address_cleanup(
        spark, other_customers + repeated_typo + similar_addresses + same_street
    )
    changed = {key: address for key, address in cleaned.items() if key[1] != address}
    assert changed == {repeated_typo[0]: "Road 5 No. 7 Linith"}


def test_does_not_merge_similar_but_distinct_addresses(spark):
    address_pairs = [
        ("Road 1 No. 23 Linith", "Road 12 No. 3 Linith"),
        ("Road 5 No. 7 A Linith", "Road 5 No. 7 B Linith"),
        ("Road 5 No. 7 Linith", "Road 5 No. 7 Lavith"),
        ("12 High Street; Linith", "12 High Street; Zavoln"),
    ]
    rows = [
        (str(n), address)
        for n, pair in enumerate(address_pairs)
        for address in pair
        for _ in range(3)
    ]
    rows += [
        ("once each", address) for address in (*address_pairs[0], *address_pairs[3])
    ]
    assert run_address_cleanup(spark, rows) == {row: row[1] for row in rows}


def test_stored_model_assigns_segments_to_held_out_buyers(spark):
    rng = random.Random(9)
    profiles = [(1, 10), (30, 300), (2, 20_000), (60, 900_000)]

    def generate_buyers(count: int):
        rows = [
            (
                sales + rng.randrange(sales // 10 + 1),
                Decimal(spent + rng.randrange(spent)),
                label,
            )
            for label, (sales, spent) in enumerate(profiles, 1)
            for _ in range(count // label**2)
        ]
        return create_df(spark, f"{BUYERS_SCHEMA}, kind int", rows)

    model = SegmentModel(
        *fit_segment_model(generate_buyers(8000)).as_row(spark).first()
    )
    assigned_df = generate_buyers(200).select("kind", model.segment()).distinct()
    assert collect_sorted_tuples(assigned_df) == [(1, 1), (2, 2), (3, 3), (4, 4)]


@pytest.mark.parametrize(
    ("spends", "segments"),
    [
        (["5", "5"], [1, 1]),
        (["-3", "0", "7"], [1, 1, 2]),
        (["1", "900000000.001", "900000000.002", "900000000.003"], [1, 2, 3, 4]),
    ],
)
def test_segment_count_is_limited_by_distinct_buyers(spark, spends, segments):
    buyers_df = create_df(
        spark, BUYERS_SCHEMA, [(1, Decimal(spent)) for spent in spends]
    )
    assigned_df = buyers_df.select(
        "total_spent", fit_segment_model(buyers_df).segment()
    )
    assert [segment for _, segment in collect_sorted_tuples(assigned_df)] == segments


def test_corrects_single_typo_but_preserves_rare_city_name(spark):
    other_customers = [(f"other{n}", f"Road {n} No. 1 Linith") for n in range(120)]
    cleaned = run_address_cleanup(
        spark, [*other_customers, ("a", "Raod 5 no. 7 Vlinith")]
    )
    assert cleaned["a", "Raod 5 no. 7 Vlinith"] == "Road 5 No. 7 Vlinith"
