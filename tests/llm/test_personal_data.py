"""All addresses, numbers and credentials in this module are synthetic test data."""

import random
import time
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    documents,
    numbered,
    odd_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillbook.llm.anchors import Scanner
from tillbook.llm.personal_data import (
    ALL_KINDS,
    STRUCTURED_KINDS,
    find_personal_data,
    redact_personal_data,
)
from tillbook.llm.queries import personal_data_spans

FRAGMENTS = """
    @ . . - + ( ) _ % a Zq é İ 😀 0 1 7 25 255 256 0042 x.test 1.2.3 4111 1111 4111111111111111 +44
    555-0100 000000000000
""".split() + [" ", " ", "\n", "\x00"]
REDACTIONS = {
    "write to ann.b+x@mail.example.test.": "write to <EMAIL>.",
    "ann [at] example [dot] test, bo(AT)example.test": "<SPELT_EMAIL>, <SPELT_EMAIL>",
    "from 192.0.2.1:80 or [2001:db8::8a2e:7334]": "from <IP>:80 or [<IPV6>]",
    "pay 4111 1111 1111 1111 now": "pay <CARD> now",
    "call +1 (555) 555-0100. Tel: (555) 555-0199.": "call <PHONE>. Tel: <LOCAL_PHONE>.",
    "at 12 North 5th Avenue, or 7 Elm Rd.": "at <STREET>, or <STREET>.",
    "ftp://ann:hunter2@localhost/x": "ftp://<LOGIN>@localhost/x",
    "https://ann:hunter2@example.test/x": "https://<LOGIN>/x",
    "IBAN: GB82 WEST 1234 5698 7654 32 BIC X": "IBAN: <IBAN> BIC X",
    "Account No. 0012-345678, SSN 078-05-1120": "Account No. <ACCOUNT>, SSN <SSN>",
    '{"API_KEY": "k3y-made-up-0001"} password=hunter22.': (
        '{"API_KEY": "<SECRET>"} password=<SECRET>.'
    ),
}
NON_PII_TEXTS = [
    "meet @noon at a@b or 1.2.3 or 1.2.3.256",
    "4111 1111 1111 1112 and +1 555 0100",
    "std::bad at 12:30:45, x[100::200], aa:bb:cc:dd:ee:ff",
    "5 cars on the road, and 3 Old Streets",
    "https://example.test/a:b IBAN GB83 WEST 1234 5698 7654 32",
    "take into account 12 cases; SSN 000-12-3456; phone 2024",
    "a token of thanks; password: unknown; secret=42",
]


def test_structured_pii_matches_reference_regexes_on_random_text():
    rng = random.Random(3)
    scanner = Scanner(ALL_KINDS)
    kind_counts = Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30)))
        actual = [span for span in scanner.spans(text) if span.kind in STRUCTURED_KINDS]
        assert actual == brute_force.find_structured_pii_spans(text), text
        kind_counts.update(span.kind for span in actual)
    assert min(kind_counts[kind] for kind in STRUCTURED_KINDS) > 100


@pytest.mark.parametrize("text", [*REDACTIONS, *NON_PII_TEXTS])
def test_span_boundaries_and_validation_for_each_pii_kind(text):
    assert Scanner(ALL_KINDS).redacted(text) == REDACTIONS.get(text, text)


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "a@",
        "+1 ",
        "a:",
        "://",
        "IBAN",
        "token=",
        " Road",
        "(at) ",
        "fax.",
    ],
)
def test_scans_repeated_anchors_in_linear_time(unit):
    start_time = time.process_time()
    Scanner(ALL_KINDS).spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 10


def test_scans_edge_case_rows_in_full_and_preserves_columns(spark):
    long_text = f"😀 {generate_text(8, 50_000)} ann@example.test"
    rows = odd_rows() + numbered([long_text, long_text, "+1.2.3.4@example.test"])
    docs = with_conflicting_columns(documents(spark, rows))
    actual = Counter(
        (row.doc_id, *row.spans) for row in find_personal_data(docs).collect()
    )
    assert actual == Counter(
        (n, *brute_force.find_structured_pii_spans(text)) for n, text, _ in rows
    )
    redacted = [long_text.replace("ann@example.test", "<EMAIL>")] * 2 + ["<EMAIL>"]
    expected = with_conflicting_columns(
        documents(spark, odd_rows() + numbered(redacted))
    )
    assert row_multiset(redact_personal_data(docs)) == row_multiset(expected)
    assert redact_personal_data(docs.limit(0)).collect() == []


def test_redacts_only_selected_pii_kinds(spark):
    docs = documents(spark, numbered(["ann@example.test at 192.0.2.1"]))
    assert redact_personal_data(docs, ["ip"]).first().text == "ann@example.test at <IP>"
    with pytest.raises(ValueError, match="kinds"):
        find_personal_data(docs, ["shoe size"])


def test_report_matches_reference_regexes_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    report = {
        row.doc_id: row for row in personal_data_spans(spark, str(data_dir)).collect()
    }
    for doc in read_sample_rows(data_dir):
        spans, row = brute_force.find_structured_pii_spans(doc["text"]), report.pop(
            doc["doc_id"]
        )
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in STRUCTURED_KINDS
        )
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert ("secret:" in row.spans) == ('token = "' in doc["text"].lower())
    assert not report
