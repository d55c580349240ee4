import zlib
from collections import Counter

import pytest

from tests.llm.brute_force import fit_witten_bell
from tests.llm.corpora import row_multiset, read_sample_rows, with_conflicting_columns
from tests.support import create_df
from tillbook.llm.queries import URL_RULES, url_verdicts
from tillbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    drop_blocked_urls,
    classify_urls,
)

PAGES_SCHEMA = "page_id long, url string"
# All URLs are synthetic test data.
PARSED_URLS = {
    "https://A.Example.COM/en/Page?x=/y#z": (
        "a.example.com",
        "/en/Page",
        "example.com/en/",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/"),
    "http://m.www.example.com/en/1": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
    ),
    "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/"),
    "http://example.com?to=http://b.net/es/": ("example.com", "", None),
    "http://example.net:80/es/": ("example.net:80", "/es/", None),
    "://NET/fr/\n\U0001f600#/": ("net", "/fr/\n\U0001f600", "net/fr/"),
    "http://É.org/" + "long/" * 20_000: ("É.org", "/" + "long/" * 20_000, None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_longest_matching_rule_takes_precedence(spark):
    rows = [*enumerate(PARSED_URLS), (0, next(iter(PARSED_URLS))), (None, None)]
    classified_rows = classify_urls(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)), URL_RULES
    ).collect()
    assert Counter(row[:4] for row in classified_rows) == Counter(
        (page_id, *PARSED_URLS[url]) for page_id, url in rows
    )
    verdicts = {rule.host + rule.path: [rule.verdict] for rule in URL_RULES}
    assert all(
        row.verdict in verdicts.get(row.rule, [ALLOW, BLOCK]) for row in classified_rows
    )


def test_scores_match_reference_markov_models_and_separate_held_out_urls(
    spark, sample_root
):
    data_dir = sample_root / "sf0.01"
    urls = {row["page_id"]: row["url"] for row in read_sample_rows(data_dir, "pages")}
    rows_by_url = {
        urls[row.page_id]: row for row in url_verdicts(spark, str(data_dir)).collect()
    }
    matched_urls = {url for url, row in rows_by_url.items() if row.rule}
    held_out = {url for url in matched_urls if zlib.crc32(url.encode()) % 5 == 0}
    allow_model, block_model = (
        fit_witten_bell(
            [
                url
                for url in matched_urls - held_out
                if rows_by_url[url].verdict == verdict
            ],
            3,
        )
        for verdict in (ALLOW, BLOCK)
    )
    for url, row in rows_by_url.items():
        assert row.score == pytest.approx(block_model(url) - allow_model(url))
    test_rows = [rows_by_url[url] for url in held_out]
    is_correct = [
        (row.block_probability > 0.5) == (row.verdict == BLOCK) for row in test_rows
    ]
    assert sum(is_correct) >= 0.8 * len(is_correct)


def test_classifier_generalizes_rules_to_unmatched_urls(spark):
    urls = [f"http://casino{n}.bad.test/free-bets/{n}" for n in range(40)]
    urls += [f"http://library{n}.good.test/articles/{n}" for n in range(40)]
    urls += [
        "http://library.other.test/articles/",
        "http://casino.other.test/free-bets/",
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, list(enumerate(urls)))
    )
    rules = [UrlRule(BLOCK, "bad.test"), UrlRule(ALLOW, "good.test")]
    assert row_multiset(drop_blocked_urls(pages_df, rules)) == row_multiset(
        pages_df.filter("page_id BETWEEN 40 AND 80")
    )
    assert row_multiset(drop_blocked_urls(pages_df, rules[:1])) == row_multiset(
        pages_df.filter("page_id >= 40")
    )
