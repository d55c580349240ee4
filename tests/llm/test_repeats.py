"""Tests for byte- and word-level substring deduplication and the underlying suffix structures."""

import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    numbered,
    odd_rows,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import create_df
from tillbook.llm.difference_cover import suffix_ranks
from tillbook.llm.suffix_array_dedup import remove_repeated_bytes
from tillbook.llm.suffix_tree_dedup import (
    SuffixTreeNode,
    iter_internal_nodes,
    partition_by_prefix,
    remove_repeated_words,
)


def collect_results(deduped_df) -> Counter:
    return Counter(
        (*row[:2], tuple(map(tuple, row.spans)), row.kept)
        for row in deduped_df.collect()
    )


def expected_results(
    rows: list[tuple], texts: list, window: int, join_tokens
) -> Counter:
    return Counter(
        (
            row[0],
            len(text),
            tuple(spans),
            join_tokens(brute_force.remove_spans(text, spans)),
        )
        for row, text, spans in zip(
            rows, texts, brute_force.repeated_spans(texts, window)
        )
    )


def expected_bytes(rows: list[tuple], window: int) -> Counter:
    return expected_results(
        rows, [(text or "").encode() for _, text, _ in rows], window, bytes
    )


def expected_words(rows: list[tuple], window: int) -> Counter:
    return expected_results(
        rows, [tuple(brute_force.words(text)) for _, text, _ in rows], window, " ".join
    )


def generate_overlapping_docs(window: int, separator: str) -> list[tuple]:
    """Build documents from shared, periodic or random segments of about `window` tokens each."""
    rng = random.Random(window)
    source = rng.choices("abc", k=12 * window)

    def generate_segment() -> list[str]:
        size = rng.randint(window // 2, 3 * window // 2)
        start = rng.randrange(len(source))
        periodic = rng.choices("abc", k=rng.randint(1, 4)) * size
        return rng.choice(
            [source[start : start + size], periodic[:size], rng.choices("abc", k=size)]
        )

    token_lists = [
        [token for _ in range(rng.randint(1, 4)) for token in generate_segment()]
        for _ in range(120)
    ]
    return numbered([separator.join(tokens) for tokens in token_lists])


def test_difference_cover_builds_full_suffix_array(spark):
    rng = random.Random(3)
    strings = [rng.choices(range(2), k=size) for size in range(1, 27)]
    strings += [[0] * 26, [1, 0] * 13] * 2
    symbols = [
        (n, pos, symbol)
        for n, string in enumerate(strings)
        for pos, symbol in enumerate(string)
    ]
    ranks = suffix_ranks(
        create_df(spark, "string long, pos int, symbol long", symbols), 26
    ).collect()
    sorted_by_suffix = sorted(
        ranks, key=lambda row: (strings[row.string][row.pos :], row.string)
    )
    assert [row.rank for row in sorted_by_suffix] == list(range(len(symbols)))


def test_byte_dedup_matches_brute_force_on_sample_and_edge_cases(spark, sample_root):
    ascii_text = generate_text(8, 300).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:400]
    below_threshold = ascii_text[500:899]
    boundary_texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    rows = (
        read_sample_documents(sample_root / "sf0.001")
        + odd_rows()
        + numbered(boundary_texts)
    )
    actual = collect_results(
        remove_repeated_bytes(with_conflicting_columns(documents(spark, rows)))
    )
    assert actual == expected_bytes(rows, 400)
    assert (0, 402, ((1, 401),), b"<>") in actual
    assert (2, 401, (), boundary_texts[2].encode()) in actual


@pytest.mark.parametrize(("window", "capacity"), [(40, 3), (90, 5000)])
def test_byte_dedup_handles_overlapping_repeats(spark, window, capacity):
    rows = generate_overlapping_docs(window, "")
    deduped_df = remove_repeated_bytes(documents(spark, rows), window, capacity)
    assert collect_results(deduped_df) == expected_bytes(rows, window)


def test_internal_nodes_are_the_branching_prefixes():
    suffixes = [b"a b c ", b"a b d ", b"a bb ", b"e ", b"e f ", b"g "]
    nodes = [
        SuffixTreeNode(2, range(0, 2)),
        SuffixTreeNode(1, range(0, 3)),
        SuffixTreeNode(1, range(3, 5)),
    ]
    assert list(iter_internal_nodes(suffixes)) == nodes


def test_extends_prefixes_only_for_oversized_partitions(spark):
    texts = [f"the same {n % 5} {n} " for n in range(50)] + [
        f"rare {n} " for n in range(10)
    ]
    texts += [f"far too common {n} " for n in range(11)]
    suffixes_df = create_df(
        spark, "suffix binary", [(text.encode(),) for text in texts]
    )
    sizes = dict(
        partition_by_prefix(suffixes_df, 3, capacity=10)
        .groupBy("prefix")
        .count()
        .collect()
    )
    assert sizes.pop(None) == 11 and list(sizes.values()) == [10] * 6


def test_word_dedup_matches_brute_force_on_sample_and_edge_cases(spark, sample_root):
    whitespace_variant = generate_text(8, 35).replace(" ", "\n\t")
    boundary_texts = [
        f"< {generate_text(8, 35)} >",
        f"[ {whitespace_variant} ]",
        f"< {generate_text(9, 34)} >",
        generate_text(9, 34),
    ]
    rows = (
        read_sample_documents(sample_root / "sf0.001")
        + odd_rows()
        + numbered(boundary_texts)
    )
    actual = collect_results(
        remove_repeated_words(with_conflicting_columns(documents(spark, rows)))
    )
    assert actual == expected_words(rows, 35)
    assert (1, 37, ((1, 36),), "[ ]") in actual
    assert (2, 36, (), boundary_texts[2]) in actual


@pytest.mark.parametrize(("window", "capacity"), [(12, 3), (35, 5000)])
def test_word_dedup_handles_overlapping_repeats(spark, window, capacity):
    rows = generate_overlapping_docs(window, " ")
    deduped_df = remove_repeated_words(documents(spark, rows), window, capacity)
    assert collect_results(deduped_df) == expected_words(rows, window)
