"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row doc size count kept score group one host rate copies draw digest fingerprint words key page
    start end name block statistics label
""".split() + ["dotted.name"]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mé",
        "ni",
        "ße",
        "tu",
        "ra",
        "vo",
        "shi",
        "pe",
        "do",
        "ya",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text, source) rows."""
    return create_df(spark, SCHEMA, rows).repartition(3)


def numbered(texts: list, source: str = "web") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def odd_rows() -> list[tuple]:
    """Return edge-case rows.

    Covers nulls in every column, empty and very long texts, and duplicate IDs, texts and rows.
    """
    shared_text = generate_text(1, 120)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", None),
        (4, "One", "b"),
        (5, "Two WORDS É\x00 \U0001f600\x1c\x85", "b"),
        (None, shared_text, "a"),
        (None, None, None),
        (None, generate_text(2, 70), "c"),
        (6, shared_text, "b"),
        (7, generate_text(3, 90), None),
        (7, generate_text(3, 90), None),
        (7, generate_text(4, 80), "c"),
        (
            2**62 + 1,
            f"{generate_text(5, 30_000)}\n{shared_text}\n{generate_text(6, 30_000)}",
            "a",
        ),
        (-8, "again " * 700, "é"),
        (9, "x" * 3_000, "Z"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def row_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def read_sample_rows(data_dir, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_sample_documents(data_dir) -> list[tuple]:
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows(data_dir)
    ]
