"""PII detection using regexes and bootstrapped context patterns, in pure Spark SQL.

Validated regex matches are the seeds. Their surrounding words form lexical patterns, such as
"call me _". Confidence scores are then propagated over the bipartite graph of patterns and
identifiers, and high-confidence patterns discover identifiers that the PII regexes miss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions.expressions import named_exprs
from market_series.llm.common.groups import with_group_aggregates
from market_series.llm.common.inputs import select_texts
from market_series.llm.common.staging import StageFunction, materialise, staging

# One regex per PII kind. The lookbehinds and possessive quantifiers do not affect the matches. They
# keep matching time linear and stack depth constant on very long runs.
_LOCAL_PART = "[A-Za-z0-9._%+-]"
PII_REGEXES = {
    "email": rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = list(PII_REGEXES)

MIN_CONFIDENCE = 0.6
MAX_ITERATIONS = 4
# Smoothing prior: each pattern is scored as if it had also matched this many non-PII values.
PRIOR_MISSES = 3
# Maximum confidence of a discovered identifier relative to a seed. Limits semantic drift.
CONFIDENCE_DECAY = 0.9

# Values that a pattern can capture: digit groups, or a token containing a digit, underscore or @.
_CANDIDATE_REGEX = (
    r"(?<![\p{L}\p{N}_@.-])"
    r"(?:[(+]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)++"
    r"|(?=[A-Za-z.-]*+[0-9_@])[\w@]++(?:[.-][\w@]++)*+)"
)
_CONTEXT_CHARS = 48
_OCTET_REGEX = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LUHN_SUM_SQL = """aggregate(
    transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, term) -> total + IF(term > 9, term - 9, term))"""
_IS_VALID_SQL = rf"""CASE kind
    WHEN 'email' THEN true
    WHEN 'ip' THEN value RLIKE r'^{_OCTET_REGEX}(\.{_OCTET_REGEX}){{3}}$'
    WHEN 'card' THEN IF(length(digits) BETWEEN 13 AND 19, {_LUHN_SUM_SQL} % 10 = 0, false)
    WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
    ELSE length(value) BETWEEN 6 AND 128 END"""
_SPAN_COLUMNS = ["doc_id", "kind", "start", "end", "value"]


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return one row per PII span: `doc_id, kind, start, end, value, by_form, confidence`.

    Offsets are in code points, and `end` is exclusive. Spans flagged `by_form` are the leftmost
    non-overlapping matches of each of `PII_REGEXES` that pass validation: octets up to 255 for IPs,
    13 to 19 digits with a valid Luhn checksum for cards, and 9 to 15 digits for phones. The other
    spans are all mentions of discovered identifiers that do not overlap those matches. `seeds` can
    supply known identifiers as `kind, value`, including custom kinds. A value that matches several
    kinds gets the one with the highest confidence, with ties going to the name that sorts last.

    Null and empty texts have no spans, and long texts are not truncated. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input returns an
    empty result.
    """
    mentions = materialise(_extract_mentions(select_texts(docs)))
    regex_matches = mentions.filter("kind != 'candidate'")
    seed_values = regex_matches.select("value", "kind")
    if seeds is not None:
        seed_values = seed_values.unionByName(seeds.select("value", "kind").dropna())
    with staging(docs.sparkSession) as stage:
        value_scores = _bootstrap_from_seeds(
            mentions, seed_values, min_confidence, max_iterations, stage
        )
        best_scores = value_scores.groupBy("value").agg(
            F.expr("max(struct(confidence, kind)) AS best")
        )
        identifiers = materialise(best_scores.select("value", "best.*"))
    discovered = (
        mentions.filter("kind = 'candidate'").drop("kind").join(identifiers, "value")
    )
    return regex_matches.selectExpr(
        *_SPAN_COLUMNS, "true AS by_form", "1D AS confidence"
    ).unionByName(
        discovered.selectExpr(*_SPAN_COLUMNS, "false AS by_form", "confidence")
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `doc_id, text` with each span replaced by `<kind>`. Overlapping spans are merged."""
    span_window = "PARTITION BY doc_id ORDER BY start, end DESC, kind"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_prev_end = spans.selectExpr(
        "*", f"coalesce(max(end) OVER ({span_window} {frame}), 0) AS resume"
    )
    redactions_expr = (
        "collect_list(struct(start, resume, kind)) FILTER (WHERE start >= resume)"
    )
    edits = with_prev_end.groupBy("doc_id").agg(
        *named_exprs(marks=f"sort_array({redactions_expr})", tail="max(end)")
    )
    segment_expr = (
        "concat(substr(text, m.resume + 1, m.start - m.resume), '<', m.kind, '>')"
    )
    redacted_text_expr = f"concat(array_join(transform(marks, m -> {segment_expr}), ''), substr(text, tail + 1))"
    joined = select_texts(docs).join(edits, "doc_id", "left")
    return joined.selectExpr("doc_id", f"coalesce({redacted_text_expr}, text) AS text")


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract valid PII matches and candidates that do not overlap them, with their `patterns`."""
    match_exprs = [
        _regex_matches_sql(kind, regex)
        for kind, regex in {**PII_REGEXES, "candidate": _CANDIDATE_REGEX}.items()
    ]
    offset_window = "PARTITION BY doc_id, kind ORDER BY rank ROWS UNBOUNDED PRECEDING"
    valid_matches = (
        documents.filter("text RLIKE '[0-9@_]'")
        .selectExpr("doc_id", f"inline(concat({', '.join(match_exprs)}))")
        .repartition("doc_id")
        .withColumn(
            "end", F.expr(f"sum(skipped + length(value)) OVER ({offset_window})")
        )
        .withColumn("start", F.expr("end - length(value)"))
        .withColumn("digits", F.expr("regexp_replace(value, '[^0-9]', '')"))
        .filter(_IS_VALID_SQL)
    )
    null_if_candidate = "IF(kind = 'candidate', NULL, {})".format
    format_window = (
        "OVER (PARTITION BY doc_id ORDER BY start {} RANGE UNBOUNDED PRECEDING)".format
    )
    overlaps_expr = (
        f"max({null_if_candidate('end')}) {format_window('ASC')} > start OR "
        f"min({null_if_candidate('start')}) {format_window('DESC')} < end"
    )
    return (
        valid_matches.withColumn("overlaps", F.expr(overlaps_expr))
        .filter("kind != 'candidate' OR overlaps IS NOT TRUE")
        .selectExpr(
            *_SPAN_COLUMNS, f"{_words('before', -1)} AS b", f"{_words('after', 1)} AS a"
        )
        .selectExpr(*_SPAN_COLUMNS, f"{_context_patterns_sql()} AS patterns")
    )


def _regex_matches_sql(kind: str, regex: str) -> str:
    """Build SQL that extracts each match with its context and distance from the previous match."""
    split_expr = f"struct(split(text, r'{regex}') AS gaps, regexp_extract_all(text, r'{regex}', 0) AS found)"
    struct_expr = f"""struct(
        '{kind}' AS kind, i AS rank, value AS value, length(cut.gaps[i]) AS skipped,
        right(cut.gaps[i], {_CONTEXT_CHARS}) AS before,
        left(cut.gaps[i + 1], {_CONTEXT_CHARS}) AS after)"""
    # The outer transform only binds the split result to a name, to avoid recomputing it per match.
    matches_expr = f"transform(array({split_expr}), cut -> transform(cut.found, (value, i) -> {struct_expr}))[0]"
    return f"IF(text RLIKE r'{regex}', {matches_expr}, array())"


def _words(context_col: str, line_index: int) -> str:
    return rf"regexp_extract_all(lower(substring_index({context_col}, '\n', {line_index})), r'\p{{L}}+', 0)"


def _context_patterns_sql() -> str:
    """Build SQL for patterns of up to two same-line words before (`b`) or after (`a`) a mention."""
    second_last = "try_element_at(b, -2)"
    last = "try_element_at(b, -1)"
    first = "try_element_at(a, 1)"
    second = "try_element_at(a, 2)"
    return f"""array_compact(array(
        {last} || ' _', {second_last} || ' ' || {last} || ' _',
        {last} || ' _ ' || {first}, '_ ' || {first} || ' ' || {second}))"""


def _bootstrap_from_seeds(
    mentions: DataFrame,
    seed_values: DataFrame,
    min_confidence: float,
    max_iterations: int,
    stage: StageFunction,
) -> DataFrame:
    """Return `value, kind, confidence` for the seeds and all identifiers discovered from them.

    A pattern's confidence is the smoothed mean confidence of its distinct values, so duplicate
    texts have no effect. A value's confidence is the probability that at least one of its trusted
    patterns is correct (noisy-OR), scaled by `CONFIDENCE_DECAY`.
    """
    edges = stage(
        mentions.selectExpr("explode(patterns) AS pattern", "value").distinct()
    )
    graph = stage(
        with_group_aggregates(edges, ["pattern"], "value", degree=("sum", "1")).filter(
            "degree > 1"
        )
    )
    value_scores = seeds = stage(
        seed_values.distinct().selectExpr("*", "1D AS confidence")
    )
    precision = F.expr(f"sum(confidence) / (max(degree) + {PRIOR_MISSES}) AS trust")
    confidence = F.expr(
        f"{CONFIDENCE_DECAY} * (1 - exp(sum(ln(1 - trust)))) AS confidence"
    )
    n_trusted = 0
    for _ in range(max_iterations):
        pattern_scores = (
            graph.join(value_scores, "value").groupBy("pattern", "kind").agg(precision)
        )
        trusted_patterns = stage(
            pattern_scores.filter(f"round(trust, 9) >= {min_confidence}")
        )
        prev_n_trusted = n_trusted
        n_trusted = trusted_patterns.count()
        if n_trusted == prev_n_trusted:
            break
        propagated_scores = (
            graph.join(trusted_patterns, "pattern")
            .groupBy("value", "kind")
            .agg(confidence)
        )
        value_scores = stage(
            seeds.unionByName(propagated_scores.join(seeds, "value", "left_anti"))
        )
    return value_scores
