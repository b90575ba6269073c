"""Corpus-wide deduplication of consecutive lines, in pure Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.llm.common.groups import with_group_aggregates
from market_series.llm.common.inputs import select_texts
from market_series.llm.common.staging import materialise

WINDOW_LINES = 3

_SPLIT_LINES_SQL = r"split(text, '\n')"
_TRIM_CHARS_SQL = r"' \t\r'"


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove every line covered by a repeat occurrence of `window` consecutive lines.

    Returns `doc_id, text, n_lines, n_removed, removed_lines` for every document, with the remaining
    text and the zero-based indices of the removed lines. Occurrences are ordered by `doc_id` and
    then by line, so repeats within a document count too, and all are detected on the original
    input. Lines are split on LF and compared after trimming spaces, tabs and CRs. Windows that
    contain only blank lines are ignored.

    A null text is treated as empty, which is one blank line. Texts with fewer than `window` lines
    are unchanged, and long texts are not truncated. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    documents = select_texts(docs)
    duplicate_lines = _find_duplicate_lines(
        materialise(_hash_line_windows(documents, window)), window
    )
    with_lines = documents.join(duplicate_lines, "doc_id", "left").selectExpr(
        "doc_id",
        f"{_SPLIT_LINES_SQL} AS lines",
        "coalesce(removed_lines, array()) AS removed_lines",
    )
    kept_indices_expr = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    return with_lines.selectExpr(
        "doc_id",
        rf"array_join(transform({kept_indices_expr}, i -> lines[i]), '\n') AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
    )


def _hash_line_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return each window's `doc_id`, first `line` and 128-bit `digest`, hashing each line once."""
    hashes_expr = f"transform({_SPLIT_LINES_SQL}, line -> sha2(btrim(line, {_TRIM_CHARS_SQL}), 256)) AS hashes"
    concat_args = ", ".join(f"hashes[i + {offset}]" for offset in range(window))
    windows_expr = (
        f"transform(sequence(0, size(hashes) - {window}), i -> concat({concat_args}))"
    )
    explode_expr = f"posexplode(IF(size(hashes) >= {window}, {windows_expr}, array())) AS (line, joined)"
    return (
        documents.selectExpr("doc_id", hashes_expr)
        .selectExpr("doc_id", explode_expr)
        .filter(f"joined != repeat(sha2('', 256), {window})")
        .selectExpr("doc_id", "line", "unhex(left(sha2(joined, 256), 32)) AS digest")
    )


def _find_duplicate_lines(windows: DataFrame, window: int) -> DataFrame:
    """Return each document's sorted, distinct line indices covered by previously seen windows."""
    position_expr = "struct(doc_id, line)"
    with_earliest = with_group_aggregates(
        windows, ["digest"], position_expr, earliest=("min", position_expr)
    )
    indices_expr = f"flatten(collect_list(sequence(line, line + {window - 1})))"
    removed_lines = F.expr(
        f"sort_array(array_distinct({indices_expr})) AS removed_lines"
    )
    return (
        with_earliest.filter(f"{position_expr} > earliest")
        .groupBy("doc_id")
        .agg(removed_lines)
    )
