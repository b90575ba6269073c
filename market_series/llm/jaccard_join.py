"""Exact Jaccard self-join on word shingles, using partition-based signatures (see `signatures`).

1. Group exact duplicates and keep one representative per group.
2. Prune sets that have more unique segments than a similar set could differ in.
3. Index the segments of the remaining sets, along with their one-deletion neighbourhoods.
4. Allocate each set's pigeonhole budget to the probes with the shortest posting lists.
5. Verify candidate pairs on the actual shingles. Each set is first compared with one central
   candidate, so that a near-duplicate cluster is connected without enumerating all its pairs.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.llm import signatures
from market_series.llm.common.batches import map_tuples
from market_series.llm.common.collisions import EntryArrays, find_colliding_entries
from market_series.llm.common.components import connected_components, with_component_id
from market_series.llm.common.groups import compute_sum, with_group_aggregates
from market_series.llm.common.inputs import (
    deduplicate_by_id,
    select_utf8_texts,
    exclude_ids,
)
from market_series.llm.common.staging import StageFunction, materialise, staging
from market_series.llm.signatures import SignatureScheme

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
# Long posting lists are split into tiles of about this many sets for comparison.
TILE_SETS = 1024


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster documents that are transitively linked by a Jaccard index of at least `threshold`.

    Returns `doc_id, n_shingles, component_id` for every document, where `component_id` is the
    smallest id in the component. A text shorter than `shingle_words` words forms a single shingle.

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    scheme = SignatureScheme(shingle_words, Fraction(threshold).limit_denominator())
    documents = select_utf8_texts(docs)
    with staging(docs.sparkSession) as stage:
        schema = "doc_id long, n_shingles long, digest binary"
        fingerprints = stage(
            map_tuples(documents, partial(_fingerprint_documents, scheme), schema)
        )
        exact_groups = stage(
            with_group_aggregates(
                fingerprints, ["digest"], "doc_id", first_id=("min", "doc_id")
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "IF(n_shingles = 0, doc_id, first_id) AS class_id",
            )
        )
        candidate_ids = stage(_prefilter_candidates(documents, exact_groups, scheme))
        sets = stage(documents.join(candidate_ids, "doc_id", "left_semi"))
        components = _find_components(sets, scheme, stage)
        clustered = with_component_id(
            exact_groups, components, "class_id", "component_id"
        )
        return materialise(clustered.select("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the lowest-id document of each `find_near_duplicates` cluster, with all its columns."""
    clusters = find_near_duplicates(docs, threshold, shingle_words)
    return exclude_ids(
        deduplicate_by_id(docs), clusters.filter("doc_id != component_id")
    )


def _prefilter_candidates(
    documents: DataFrame, exact_groups: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Return the ids of the representatives that share enough segments to possibly have a match."""
    schema = "key long, doc_id long, band int, n_needed int"
    n_expected = compute_sum(exact_groups, "n_shingles") // 2
    collisions = find_colliding_entries(
        documents, partial(_generate_segment_entries, scheme), schema, n_expected
    )
    eligible = (
        collisions.groupBy("doc_id", "band", "n_needed")
        .count()
        .filter("count >= n_needed")
    )
    return (
        exact_groups.filter("doc_id = class_id")
        .select("doc_id")
        .join(eligible, "doc_id", "left_semi")
    )


def _find_components(
    sets: DataFrame, scheme: SignatureScheme, stage: StageFunction
) -> DataFrame:
    postings = stage(_build_postings(sets, scheme, stage))
    probes = stage(_select_probe_lists(postings))
    clusters = connected_components(
        _verify(_find_central_candidates(probes), sets, scheme), stage
    )
    candidates = stage(
        _find_cross_cluster_candidates(clusters, probes, postings, sets, scheme, stage)
    )
    if candidates.isEmpty():
        return clusters
    return connected_components(
        clusters.union(_verify(candidates, sets, scheme)), stage
    )


def _build_postings(
    sets: DataFrame, scheme: SignatureScheme, stage: StageFunction
) -> DataFrame:
    """Return the colliding signatures, each with the lengths of its key's two posting lists.

    Each key has one list of indexed `whole` segments and one of indexed deletions (segments with
    one shingle removed). Deletions never need to match each other, so those that match no whole
    segment are dropped early.
    """
    schema = (
        "doc_id long, band int, is_home boolean, n_spare int, "
        "whole_keys array<long>, segments array<int>, deletion_keys array<long>"
    )
    doc_signatures = map_tuples(
        sets, partial(_generate_neighbourhood_signatures, scheme), schema
    )
    base_cols = ["doc_id", "band", "is_home", "n_spare"]
    whole_segments = stage(
        doc_signatures.selectExpr(
            *base_cols, "posexplode(whole_keys) AS (segment, key)"
        )
    )
    deletions = doc_signatures.selectExpr(
        *base_cols, "inline(arrays_zip(segments, deletion_keys)) AS (segment, key)"
    ).join(stage(whole_segments.select("key").distinct()), "key", "left_semi")
    postings = whole_segments.selectExpr("*", "true AS whole").unionByName(
        stage(deletions).selectExpr("*", "false AS whole")
    )
    with_counts = with_group_aggregates(
        postings,
        ["key"],
        "doc_id",
        n_whole=("sum", "int(is_home AND whole)"),
        n_deletions=("sum", "int(is_home AND NOT whole)"),
        n_all=("sum", "1"),
    )
    return with_counts.filter("n_all > 1 AND n_whole + n_deletions > 0").drop("n_all")


def _select_probe_lists(postings: DataFrame) -> DataFrame:
    """Select the posting lists that each set must probe, as `doc_id, list, centrality`.

    Each segment has two probe units. The first finds sets with an identical segment, and the second
    finds sets whose segment differs by one shingle. A set missed by every selected unit differs by
    at least one shingle per unit, so any `probe_distance + 1` units suffice. The `n_spare` most
    expensive units are skipped. Units without matches have zero cost and need no row.
    """
    # `key` identifies the whole-segment posting list, and `~key` the deletion posting list.
    probe_units_expr = """stack(2,
        1, key, IF(whole, n_whole - int(is_home), 0),
        2, IF(whole, ~key, key), IF(whole, n_deletions, n_whole)) AS (unit, list, cost)"""
    set_partition = "PARTITION BY doc_id, band"
    # The second unit's cost includes the first's, so that it is never selected alone.
    cumulative_cost_expr = (
        f"sum(cost) OVER ({set_partition}, segment ORDER BY unit) AS price"
    )
    rank_expr = f"dense_rank() OVER ({set_partition} ORDER BY price DESC, unit DESC, segment) AS rank"
    return (
        postings.repartition("doc_id")
        .selectExpr("doc_id", "band", "n_spare", "segment", probe_units_expr)
        .filter("cost > 0 OR unit = 2")
        .selectExpr("*", cumulative_cost_expr)
        .selectExpr("*", rank_expr, f"sum(cost) OVER ({set_partition}) AS centrality")
        .filter("rank > n_spare AND cost > 0")
        .select("doc_id", "list", "centrality")
    )


def _find_central_candidates(probes: DataFrame) -> DataFrame:
    """Pair each set with the other set that is most often the most central prober of its lists."""
    with_leader = with_group_aggregates(
        probes, ["list"], "doc_id", leader=("max", "struct(centrality, doc_id)")
    )
    votes = (
        with_leader.selectExpr("doc_id AS a", "leader.doc_id AS b")
        .filter("a != b")
        .groupBy("a", "b")
    )
    return votes.count().groupBy("a").agg(F.expr("max_by(b, struct(count, b)) AS b"))


def _find_cross_cluster_candidates(
    clusters: DataFrame,
    probes: DataFrame,
    postings: DataFrame,
    sets: DataFrame,
    scheme: SignatureScheme,
    stage: StageFunction,
) -> DataFrame:
    """Return all cross-cluster candidate pairs `a, b` that pass the size and sketch filters.

    The core of a posting list is the cluster (`family`) of its most central set. Core sets are
    compared only with non-core sets, so the work within a cluster stays linear in its size.
    """
    index_entries = postings.filter("is_home").selectExpr(
        "doc_id", "IF(whole, key, ~key) AS list", "0L AS centrality", "false AS asks"
    )
    entries = index_entries.unionByName(probes.selectExpr("*", "true AS asks"))
    with_list_stats = with_group_aggregates(
        stage(with_component_id(entries, clusters, "doc_id", "family")),
        ["list"],
        "doc_id",
        leader=("max", "struct(centrality, family)"),
        lowest=("min", "family"),
        highest=("max", "family"),
        n_entries=("sum", "1"),
    )
    multi_cluster_entries = with_list_stats.filter(
        "leader.centrality > 0 AND lowest < highest"
    ).selectExpr(
        "list",
        "doc_id",
        "family",
        "asks",
        "family = leader.family AS in_core",
        f"int(ceil(n_entries / {TILE_SETS})) AS n_tiles",
    )
    schema = "doc_id long, size long, bits array<long>"
    sketches = map_tuples(sets, partial(_compute_sketches, scheme), schema)
    with_sketches = stage(multi_cluster_entries.join(sketches, "doc_id"))
    # Salt the join: indexed sets are hashed to tiles from 0 up, and probing core sets to tiles from
    # -1 down. Only non-core sets are replicated to all tiles of the other side.
    salt_expr = "pmod(hash(doc_id), n_tiles)"
    index_tiles_expr = f"IF(in_core, array({salt_expr}), array_append(sequence(-n_tiles, -1), {salt_expr}))"
    probe_tiles_expr = f"IF(in_core, array(-1 - {salt_expr}), sequence(0, n_tiles - 1))"
    index_side = (
        with_sketches.filter("NOT asks")
        .selectExpr("*", f"explode({index_tiles_expr}) AS tile")
        .alias("b")
    )
    probe_side = (
        with_sketches.filter("asks")
        .selectExpr("*", f"explode({probe_tiles_expr}) AS tile")
        .alias("a")
    )

    p, q = scheme.threshold.as_integer_ratio()
    word_indices = range(signatures.SKETCH_WORDS)
    hamming_expr = " + ".join(
        f"bit_count(a.bits[{i}] ^ b.bits[{i}])" for i in word_indices
    )
    join_condition = f"""a.list = b.list AND a.tile = b.tile AND a.family != b.family
        AND b.size <= a.size AND {q} * b.size >= {p} * a.size
        AND {q + p}L * ({hamming_expr}) <= {q - p} * (a.size + b.size)"""
    # Force a sort-merge join: the stored sketches compress so well that Spark would broadcast them.
    pairs = probe_side.join(index_side.hint("merge"), F.expr(join_condition))
    id_cols = "a.doc_id, b.doc_id"
    return pairs.selectExpr(
        f"greatest({id_cols}) AS a", f"least({id_cols}) AS b"
    ).distinct()


def _verify(
    candidates: DataFrame, sets: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Keep the candidate pairs `a, b` whose actual shingle sets meet the similarity threshold."""

    def filter_similar_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        cached_id, cached_shingles = None, set()
        for a, b, a_text, b_text in rows:
            if b != cached_id:
                cached_id = b
                cached_shingles = scheme.shingles(b_text)
            if scheme.are_similar(scheme.shingles(a_text), cached_shingles):
                yield a, b

    with_texts = candidates.join(sets.toDF("a", "a_text"), "a").join(
        sets.toDF("b", "b_text"), "b"
    )
    return map_tuples(
        with_texts.select("a", "b", "a_text", "b_text"),
        filter_similar_pairs,
        "a long, b long",
    )


def _fingerprint_documents(
    scheme: SignatureScheme, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, text in rows:
        yield doc_id, len(scheme.hashes(text)), hashlib.sha256(text.lower()).digest()


def _generate_segment_entries(
    scheme: SignatureScheme, doc_id: int, text: bytes
) -> Iterator[EntryArrays]:
    hashes = scheme.hashes(text)
    for band in scheme.bands(len(hashes)):
        keys, _, _ = signatures.compute_segment_keys(hashes, band)
        yield {
            "key": keys,
            "doc_id": np.full(len(keys), doc_id),
            "band": np.full(len(keys), band.salt, np.int32),
            "n_needed": np.full(
                len(keys), band.n_segments - band.any_distance, np.int32
            ),
        }


def _generate_neighbourhood_signatures(
    scheme: SignatureScheme, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, text in rows:
        hashes = scheme.hashes(text)
        for band in scheme.bands(len(hashes)):
            n_spare = 2 * band.n_segments - (band.probe_distance + 1)
            yield doc_id, band.salt, band.is_home, n_spare, *signatures.compute_segment_keys(
                hashes, band
            )


def _compute_sketches(
    scheme: SignatureScheme, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, text in rows:
        hashes = scheme.hashes(text)
        yield doc_id, len(hashes), signatures.compute_parity_sketch(hashes)
