"""Exact deduplication that keeps very frequent texts (heavy hitters) out of the shuffle."""

import hashlib
import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions.expressions import named_exprs
from market_series.llm.common.batches import map_tuples
from market_series.llm.common.inputs import (
    deduplicate_by_id,
    select_utf8_texts,
    exclude_ids,
)
from market_series.llm.common.staging import materialise

MISRA_GRIES_COUNTERS = 10_000


def find_exact_duplicates(
    docs: DataFrame, n_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, keeping each group's max `doc_id`.

    Returns `doc_id, keep_id, group_size, kept, text_sha256` for every document. The heavy hitters,
    at most `n_counters` rows, are broadcast, so their duplicates are resolved map-side. The other
    digests are shuffled, and none of them accounts for more than 2 / `n_counters` of the rows. The
    result does not depend on `n_counters`.

    Null text is treated as an empty string, and texts are hashed in full regardless of length. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty
    input produces an empty result.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(docs, n_counters)
    frequent = digests.join(heavy_hitters, "digest")
    return frequent.unionByName(
        _group_infrequent_digests(digests, heavy_hitters)
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, n_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with all their columns.

    Duplicates of heavy hitters are dropped map-side, so neither they nor their ids are shuffled.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(docs, n_counters)
    documents = deduplicate_by_id(docs)
    if not heavy_hitters.isEmpty():
        digest = F.arrow_udf(_hash_texts, "binary")(
            F.expr("binary(coalesce(docs.text, ''))")
        )
        is_duplicate = (digest == F.col("winners.digest")) & F.expr(
            "docs.doc_id != winners.keep_id"
        )
        documents = documents.alias("docs").join(
            heavy_hitters.alias("winners"), is_duplicate, "left_anti"
        )
    return exclude_ids(
        documents,
        _group_infrequent_digests(digests, heavy_hitters).filter("doc_id != keep_id"),
    )


def find_heavy_hitters(digests: DataFrame, n_counters: int) -> DataFrame:
    """Return the exact `keep_id` and `group_size` of digests in over 1 / `n_counters` of the rows.

    Every digest with over twice that frequency is guaranteed to be included. A Misra-Gries summary
    is built per partition, the summaries are merged, and the top candidates are counted exactly.
    """
    if n_counters < 1:
        raise ValueError("counters must be at least 1")

    def summarise_partition(rows: Iterator[tuple]) -> Iterable[tuple]:
        return misra_gries((digest for (digest,) in rows), n_counters).items()

    summaries = map_tuples(
        digests.select("digest"), summarise_partition, "digest binary, seen long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("seen").alias("seen"))
    candidates = merged.orderBy(F.desc("seen"), "digest").limit(n_counters)
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(*named_exprs(keep_id="max(doc_id)", group_size="count(*)"))
        .filter(f"group_size > {max(1, digests.count() // n_counters)}")
    )


def misra_gries(items: Iterable, n_counters: int) -> Counter:
    """Estimate counts for up to `n_counters` items, undercounting by <= n / (`n_counters` + 1)."""
    counts = Counter()
    for chunk in batched(items, n_counters):
        counts.update(chunk)
        if len(counts) > n_counters:
            decrement = heapq.nlargest(n_counters + 1, counts.values())[-1]
            counts = Counter(
                {item: n - decrement for item, n in counts.items() if n > decrement}
            )
    return counts


def _compute_digests_and_heavy_hitters(
    docs: DataFrame, n_counters: int
) -> tuple[DataFrame, DataFrame]:
    digest = F.arrow_udf(_hash_texts, "binary")("text").alias("digest")
    digests = materialise(select_utf8_texts(docs).select("doc_id", digest))
    return digests, F.broadcast(materialise(find_heavy_hitters(digests, n_counters)))


def _group_infrequent_digests(
    digests: DataFrame, heavy_hitters: DataFrame
) -> DataFrame:
    return digests.join(heavy_hitters, "digest", "left_anti").selectExpr(
        "*",
        "max(doc_id) OVER (PARTITION BY digest) AS keep_id",
        "count(*) OVER (PARTITION BY digest) AS group_size",
    )


def _hash_texts(texts: pa.Array) -> pa.Array:
    # `bytes.lower` only lowercases ASCII A-Z.
    return pa.array(
        [hashlib.sha256(text.as_py().lower()).digest() for text in texts], pa.binary()
    )
