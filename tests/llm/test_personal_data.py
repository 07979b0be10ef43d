"""Tests for PII detection and masking. All addresses and numbers here are synthetic."""

import re
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq

from guildhall.llm import queries
from guildhall.llm.personal_data import (
    BASE_RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    get_query_plan,
    with_conflicting_columns,
)

CARD = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_rules(spark):
    parts = [
        *"@@..--  +_()a😀\n019",
        "255",
        "256",
        "1.2.3",
        "a@b.c",
        CARD,
        "+1 555",
        "0" * 12,
    ]
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"{CARD} 1234",
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    rows = collect_sorted(
        find_personal_data(make_documents(spark, texts), recognizers=BASE_RECOGNIZERS)
    )
    actual = [[span[:3] for span in row.personal_data] for row in rows]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32 BIC": [("iban", 0.8)],
        "bank: DE89370400440532013000": [("iban", 1.0)],
        "to GB83 WEST 1234 5698 7654 32": [],
        CARD: [("card", 0.7)],
        f"Visa {CARD}": [("card", 1.0)],
        f"{CARD} (order)": [("card", 0.5)],
        f"visa {'x' * 60} {CARD}": [("card", 0.7)],
        "card 4111 1111 1111 1112": [],
        "Amex 3782 822463 10005": [("short_card", 0.7)],
        "3782 822463 10005": [],
        "routing 123456780": [("routing_number", 0.6)],
        "routing 123456789": [],
        "SSN 123-45-6789": [("ssn", 0.7)],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        "call (212) 555-0100": [("local_phone", 0.6)],
        "call +1 (212) 555-0100": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    rows = find_personal_data(make_documents(spark, list(expected))).collect()
    assert {
        row.text: [(s.kind, s.score) for s in row.personal_data] for row in rows
    } == expected


def test_masking_replaces_only_detected_spans(spark):
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀 ann@mail.example\ufeff, 10.0.0.1": "😀 [EMAIL]\ufeff, [IP]",
        "root@10.0.0.1 é": "[EMAIL] é",
        f"{CARD}@mail.example!": "[CARD]!",
        "1.2.3.4+1 555 010 0100": "[IP][PHONE]",
    }
    docs = with_conflicting_columns(
        make_documents(spark, 2 * list(expected), 2 * len(expected) * [None]), "spans"
    )
    masked = mask_personal_data(docs.withColumn("before", docs.text))
    assert masked.columns == [*docs.columns, "before"]
    rows = masked.collect()
    assert {row.before: row.text for row in rows} == expected and len(rows) == 2 * len(
        expected
    )


def test_long_adversarial_texts_avoid_quadratic_time_and_stack_overflow(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c" * 20_000,
    ]
    rows = collect_sorted(mask_personal_data(make_documents(spark, texts)))
    assert [row.text for row in rows] == [*texts[:2], "[EMAIL]", "é [EMAIL]" * 20_000]


def test_handles_empty_table_with_conflicting_column(spark):
    result = find_personal_data(
        with_conflicting_columns(make_documents(spark, []), "personal_data")
    )
    assert result.columns.count("personal_data") == 1 and result.collect() == []


def test_query_returns_base_spans_without_python_udfs(spark, medium_dir, capsys):
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    result = queries.personal_data_spans(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result, capsys))
    for text, row in zip(texts, collect_sorted(result), strict=True):
        spans = plain_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
