"""Tests for line deduplication against a sequential reference implementation."""

import random

import pytest

from market_series.llm.line_dedup import remove_repeated_lines
from tests.llm import corpus
from tests.support.compare import assert_rows_equal


def brute_force(rows, width):
    seen = set()
    for doc_id, text in corpus.texts_by_id(rows).items():
        lines, removed = text.split("\n"), set()
        for start in range(len(lines) - width + 1):
            window = tuple(line.strip(" \t\r") for line in lines[start : start + width])
            if any(window) and window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        yield {
            "doc_id": doc_id,
            "text": "\n".join(line for i, line in enumerate(lines) if i not in removed),
            "n_lines": len(lines),
            "n_removed": len(removed),
            "removed_lines": sorted(removed),
        }


@pytest.mark.parametrize("width", [1, 3])
def test_removes_duplicate_windows_after_first_occurrence(spark, width):
    rng = random.Random(0)
    lines = ["", " ", "a", "a\r", "A", "ab", "b", "\té", "é", "c", "d"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)]
    long_text = "\n".join(map(str, range(30_000)))
    rows = corpus.with_edge_case_rows(
        ["x\ny\nz", "xy\n\nz", "q\nq\nq\nq", long_text, long_text + "\nend", *texts]
    )
    result_df = remove_repeated_lines(corpus.make_dataframe(spark, rows), width)
    assert_rows_equal(result_df, brute_force(rows, width), "doc_id")


def test_empty_input(spark):
    assert remove_repeated_lines(corpus.make_dataframe(spark, [])).collect() == []
