"""Tests for PII detection against reference regular expressions. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from riverflow.llm import queries
from riverflow.llm.personal_data import detect_pii
from tests.llm.corpus import (
    collect_and_check_extra_columns,
    make_documents_df,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, sample_folder


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_digits = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts):
    result = (
        detect_pii(make_documents_df(spark, enumerate(texts)))
        .toArrow()
        .sort_by("doc_id")
    )
    return [
        [tuple(span.values()) for span in spans]
        for spans in result["spans"].to_pylist()
    ]


def test_sample_corpus_matches_reference(spark):
    expected = []
    for row in pq.read_table(
        f"{sample_folder('sf0.01')}/documents.parquet"
    ).to_pylist():
        spans = reference_spans(row["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    assert collect_sorted_rows(
        queries.personal_data_spans(spark, sample_folder("sf0.01"))
    ) == sorted(expected)


def test_fuzzed_texts_match_reference(spark):
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "0",
        "1",
        "25",
        "256",
        "0000000000007",
        "10.0.0.1",
        "\n",
        "😀",
        "é",
        "٣",
        "4111 1111 1111 1111",
        "30569309025904",
        "+1 (202) 555-0143",
        " version ",
        "x.y",
        "%",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    for text, spans in zip(texts, detect_spans(spark, texts)):
        assert [
            span[:3] for span in spans if span[0] in REFERENCE_PATTERNS
        ] == reference_spans(text), text


def test_long_runs_and_many_matches_do_not_hang_or_overflow(spark):
    n = 200_000
    actual = detect_spans(
        spark, ["a" * n + "@", "1" * n, "1 " * n, "x@y" + ".z" * n, "😀 a@b.c" * 20_000]
    )
    assert actual[:4] == [[], [], [], [("email", 0, 3 + 2 * n, 0.9)]]
    assert actual[4] == [("email", 7 * i + 2, 7 * i + 7, 0.9) for i in range(20_000)]


def test_validates_checksums_and_adjusts_confidence_by_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0, 27, 0.85)],
        "IBAN DE89370400440532013000.": [("iban", 5, 27, 1.0)],
        "GB82 WEST 1234 5698 7654 33": [],
        "ES91 2100 0418 4502 0005 1332 BIC ABCDESMM": [("iban", 0, 29, 0.85)],
        "BE68539007547034 1200 EUR": [("iban", 0, 16, 0.85)],
        "AT61 1904 3002 3457 3201 BE68 5390 0754 7034": [
            ("iban", 0, 24, 0.85),
            ("iban", 25, 44, 0.85),
        ],
        "BE68 5390 0754 7035 EUR": [],
        "SSN: 123-45-6789": [("ssn", 5, 16, 0.7)],
        "123-45-6789": [],
        "SSN 666-45-6789": [],
        "SSN" + " " * 41 + "123-45-6789": [],
        "123456780 is the routing number": [("routing", 0, 9, 0.6)],
        "routing 123456781": [],
        "Call (202) 555-0143": [("local_phone", 5, 19, 0.65)],
        "recall 202-555-0143": [],
        "call about order 202-555-0143": [],
        "call +1 (202) 555-0143": [("phone", 5, 22, 1.0)],
        "10.2.3.4": [("ip", 0, 8, 0.8)],
        "version 10.2.3.4": [("ip", 8, 16, 0.55)],
    }
    assert dict(zip(cases, detect_spans(spark, cases))) == cases


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*edge_case_rows(), *[(None, "to a@b.c", None)] * 2]
    actual = collect_and_check_extra_columns(
        detect_pii(with_clashing_columns(make_documents_df(spark, rows), "Spans"))
    )
    assert sorted(len(row["spans"]) for row in actual) == [0] * len(
        edge_case_rows()
    ) + [1, 1]
    assert detect_spans(spark, []) == []
