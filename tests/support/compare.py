"""Helpers for comparing result rows by key and checking query plans."""

import math
import re

from pyspark.sql import DataFrame


def collect_rows(result):
    """Collect DataFrame rows as dicts with timezone-aware timestamps."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def column(result, name, order_by="date"):
    """Return the values of column `name`, sorted by column `order_by`."""
    return [
        row[name] for row in sorted(collect_rows(result), key=lambda row: row[order_by])
    ]


def assert_rows_equal(actual, expected, key, relative=1e-9, absolute=1e-9):
    """Assert that columns, unique keys and values match, comparing floats within a tolerance."""
    actual_by_key = _index_by_key(actual, key)
    expected_by_key = _index_by_key(expected, key)
    assert actual_by_key.keys() == expected_by_key.keys(), sorted(
        actual_by_key.keys() ^ expected_by_key.keys(), key=str
    )[:5]
    mismatches = []
    for row_key, row in expected_by_key.items():
        assert actual_by_key[row_key].keys() == row.keys(), (
            list(actual_by_key[row_key]),
            list(row),
        )
        mismatches += [
            (row_key, name, actual_by_key[row_key][name], value)
            for name, value in row.items()
            if not _values_match(
                actual_by_key[row_key][name], value, relative, absolute
            )
        ]
    assert not mismatches, (len(mismatches), mismatches[:5])


def assert_scalable_plans(plans):
    """Fail on Cartesian or nested-loop joins, single-partition shuffles or row-at-a-time Python UDFs."""
    forbidden_pattern = (
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython"
    )
    assert not re.findall(forbidden_pattern, "".join(plans))


def _index_by_key(result, key):
    rows = collect_rows(result)
    rows_by_key = {tuple(row[name] for name in key.split()): row for row in rows}
    assert len(rows_by_key) == len(rows), f"repeated {key}"
    return rows_by_key


def _values_match(left, right, relative, absolute):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=relative, abs_tol=absolute)
    return left == right
