"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import random
import re

from market_series.llm import pii
from tests.llm import corpus


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_format_detection_matches_reference_regexes(spark):
    rng = random.Random(0)
    parts = [*"@.-_+( )\n0😀é", "a@b.c", "10.0.0.1", "0255", "256"]
    parts += ["4111 1111 1111 1111", "+1 555 0100"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    rows = corpus.with_edge_case_rows(
        [*texts, "a@b.c_d@e.f", "999.1.2.3.4", "1.2.3.4.5.6.7.8"]
    )
    expected = [
        (doc_id, kind, *match.span(), match[0])
        for doc_id, text in corpus.texts_by_id(rows).items()
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    actual = (
        pii.find_pii(corpus.make_dataframe(spark, rows)).filter("by_form").collect()
    )
    assert {span[1] for span in expected} == set(REFERENCE_RULES)
    assert sorted(row[:5] for row in actual) == sorted(expected)


def test_detects_pii_after_long_repetitive_prefix(spark):
    prefixes = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000,
        "a." * 100_000,
        "12 ba " * 20_000,
    ]
    docs_df = corpus.make_dataframe(
        spark, [(n, f"{prefix}, jo@example.org") for n, prefix in enumerate(prefixes)]
    )
    actual = pii.find_pii(docs_df).collect()
    expected = [(n, "email", len(prefix) + 2) for n, prefix in enumerate(prefixes)]
    assert sorted(row[:3] for row in actual) == expected


def test_bootstrapping_discovers_new_identifiers_and_patterns(spark):
    texts = [f"Please call +1 202 555 01{n:02}." for n in range(40)]
    texts += [
        f"{context} 555-01{n:02}."
        for n in range(16)
        for context in ("Please call", "Fax:")
    ]
    texts += [
        "Fax: 202/555/0199",
        "See invoice 2024-0001.",
        *["Order +1 202 555 0100."] * 50,
    ]
    texts += ["Order 77-88-99", *(f"patient no. PX{n:05}" for n in range(12))]
    seeds_df = spark.createDataFrame(
        [("patient", f"PX{n:05}") for n in range(11)], ["kind", "value"]
    )
    actual = pii.find_pii(
        corpus.make_dataframe(spark, enumerate(texts)), seeds_df
    ).collect()

    assert sum(row.by_form for row in actual) == 90
    assert all(texts[row.doc_id][row.start : row.end] == row.value for row in actual)
    assert {(row.kind, row.value) for row in actual if not row.by_form} == {
        *(("phone", f"555-01{n:02}") for n in range(16)),
        ("phone", "202/555/0199"),
        *(("patient", f"PX{n:05}") for n in range(12)),
    }


def test_redaction_merges_overlapping_spans(spark):
    docs_df = corpus.make_dataframe(
        spark, [(1, "😀 jo@10.0.0.1, or 10.0.0.2!"), (2, "nothing"), (3, None)]
    )
    redacted_df = pii.redact(docs_df, pii.find_pii(docs_df, max_iterations=0))
    assert dict(redacted_df.collect()) == {
        1: "😀 <email>, or <ip>!",
        2: "nothing",
        3: "",
    }


def test_empty_input(spark):
    assert pii.find_pii(corpus.make_dataframe(spark, [])).collect() == []
