"""Detect toxic passages as maximum-scoring segments of word log-odds.

Word log-odds are estimated with a Dirichlet prior (Monroe, Colaresi and Quinn, 2008). A linear scan
finds all maximal segments of a text, an extreme-value tail fitted on non-toxic text determines
their significance, and their combined p-values are calibrated to a probability. Both the tail
distribution and the calibration are fitted on out-of-fold scores.
"""

import math
import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from market_series.functions.expressions import named_exprs
from market_series.llm.common.batches import (
    map_tuples,
    chunk_by_size,
    run_start_mask,
    splitmix64,
    iter_tuples,
)
from market_series.llm.common.inputs import deduplicate_by_id, select_texts
from market_series.llm.common.staging import StageFunction, staging
from market_series.llm.segments import (
    WORD_REGEX,
    Lexicon,
    TailDistribution,
    TokenizedTexts,
)

MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 50_000
TOXICITY_THRESHOLD = 0.7
SIGNIFICANCE_LEVEL = 0.05

N_FOLDS = 4
# Prior pseudo-count per feature, in documents, split between classes in proportion to text volume.
PRIOR_DOCUMENTS = 2.0
# Feature selection thresholds. The likelihood-ratio (G) statistic corresponds to p < 0.00001.
MIN_LOG_ODDS = 2.5
MIN_G_STATISTIC = 19.5
# Minimum penalty that a word outside the lexicon applies to a segment's score.
MIN_DRIFT = 0.01
# Bytes of text that a task tokenizes at a time.
CHUNK_BYTES = 8 << 20
_N_MIN_HASHES = 7
_EMPTY_LEXICON = Lexicon({}, -MIN_DRIFT)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores, and logistic calibration coefficients."""

    lexicon: Lexicon
    tail: TailDistribution
    intercept: float
    slope: float

    def probability(self, scores: Sequence[float], n_words: int) -> float:
        """Return the probability that a text with these segment scores is toxic."""
        return float(
            _sigmoid(
                self.intercept
                + self.slope * _combine_p_values(self.tail, scores, n_words)
            )
        )


def fit(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train a model on at most `max_rows` of the `doc_id, toxic` labels, sampled by id hash.

    Near-duplicates share the weight of one document, so a heavily repeated text does not make its
    neutral words look toxic. Null labels and labels without a document are ignored, and an id with
    conflicting labels counts as toxic. If either class has no examples, all texts score the same.
    """
    documents = select_texts(docs)
    labels_by_doc = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = labels_by_doc.agg(F.expr("max(int(int(toxic) > 0)) AS toxic"))
    matched_labels = doc_labels.join(documents, "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    with staging(docs.sparkSession) as stage:
        sample = _assign_folds_and_weights(
            stage(documents.join(F.broadcast(sampled_labels), "doc_id")), stage
        )
        full_lexicon, *fold_lexicons = _fit_fold_lexicons(
            stage(_count_features(sample))
        )
        scans = _scan_held_out(sample, fold_lexicons).collect()
    tail = _fit_tail_distribution([scan for scan in scans if not scan.toxic])
    return ToxicityModel(full_lexicon, tail, *_fit_logistic_regression(scans, tail))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, score, passages` per document, using only its text and without a shuffle.

    Passages are the significant segments, with `start, end` in code points and `log_odds, p_value`.
    Null or empty text scores like any text without passages, and long texts are not truncated. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty
    input gives an empty result.
    """

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (text, doc_id), (n_words, segments) in _scan_rows(rows, model.lexicon):
            candidates = [
                (*segment, model.tail.p_value(segment.score, n_words))
                for segment in segments
            ]
            significant = [
                passage for passage in candidates if passage[-1] <= SIGNIFICANCE_LEVEL
            ]
            spans = (
                [word.span() for word in WORD_REGEX.finditer(text)]
                if significant
                else []
            )
            passages = [
                (spans[start][0], spans[end - 1][1], *stats)
                for start, end, *stats in significant
            ]
            yield doc_id, model.probability(
                [s.score for s in segments], n_words
            ), passages

    passage_type = "struct<start: long, end: long, log_odds: double, p_value: double>"
    schema = f"doc_id long, score double, passages array<{passage_type}>"
    return map_tuples(
        select_texts(docs).select("text", "doc_id"), score_partition, schema
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, with all columns and without a shuffle."""

    @F.arrow_udf("double")
    def predict_toxicity(batch: pa.Array) -> pa.Array:
        scans = _scan_rows(
            iter_tuples([pa.record_batch({"text": batch})]), model.lexicon
        )
        probabilities = [
            model.probability([s.score for s in segments], n)
            for _, (n, segments) in scans
        ]
        return pa.array(probabilities, pa.float64())

    return deduplicate_by_id(docs).filter(
        predict_toxicity(F.expr("coalesce(text, '')")) < threshold
    )


def _assign_folds_and_weights(sample: DataFrame, stage: StageFunction) -> DataFrame:
    """Return `text, toxic, fold, weight`. Near-duplicates mostly share a fold and a total weight of 1.

    A text's duplicate cluster size is estimated as the median number of texts that share one of its
    MinHash values. The broadcast tables are bounded by the sample size.
    """
    schema = "doc_id long, hashes array<long>"
    signatures = map_tuples(
        sample.select("doc_id", "text"), _compute_min_hashes, schema
    )
    hashes = stage(signatures.selectExpr("doc_id", "explode(hashes) AS hash"))
    hashes_with_counts = hashes.join(
        F.broadcast(hashes.groupBy("hash").count()), "hash"
    )
    weights = hashes_with_counts.groupBy("doc_id").agg(
        *named_exprs(
            fold=f"int(pmod(min(hash), {N_FOLDS}))", weight="1 / median(count)"
        )
    )
    weighted = sample.join(F.broadcast(stage(weights)), "doc_id")
    return weighted.select("text", "toxic", "fold", "weight")


def _compute_min_hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        word_hashes = np.fromiter(
            map(zlib.crc32, [b"", b"", *text.encode().split(), b""]), np.uint64
        )
        trigrams = (
            splitmix64(word_hashes[:-2] << 32 | word_hashes[1:-1]) + word_hashes[2:]
        )
        yield doc_id, [
            int(splitmix64(trigrams ^ (k << 40)).min()) >> 1
            for k in range(_N_MIN_HASHES)
        ]


def _count_features(sample: DataFrame) -> DataFrame:
    """Compute each feature's weighted `toxic` and `clean` document frequency per fold.

    The empty-string feature counts the distinct words of every document, as a measure of text volume.
    """

    schema = "feature string, toxic long, fold long, weight double"
    counts = sample.mapInArrow(_count_partition_features, schema)
    fold_weight_sql = "sum(IF(toxic = {} AND fold = {}, weight, 0))".format
    aggregations = {
        name: f"array({', '.join(fold_weight_sql(label, fold) for fold in range(N_FOLDS))})"
        for label, name in enumerate(["clean", "toxic"])
    }
    return (
        counts.groupBy("feature")
        .agg(*named_exprs(**aggregations))
        .filter("array_max(toxic) > 0")
    )


def _count_partition_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_text_rows(iter_tuples(batches)):
        texts, *metadata = zip(*chunk)
        toxic, fold, weight = map(np.array, metadata)
        tokens = TokenizedTexts(texts)
        token_doc_indices = np.repeat(np.arange(len(chunk)), np.diff(tokens.offsets))
        doc_term_keys = np.sort(
            token_doc_indices * tokens.n_spellings + tokens.spellings
        )
        doc_indices, term_ids = np.divmod(
            doc_term_keys[run_start_mask(doc_term_keys)], tokens.n_spellings
        )
        features = tokens.features.dictionary_encode()
        names = pa.concat_arrays([features.dictionary, pa.array([""])])
        for label, fold_id in set(zip(toxic, fold)):
            doc_weights = weight * (toxic == label) * (fold == fold_id)
            term_weights = np.bincount(term_ids, doc_weights[doc_indices])
            feature_weights = np.bincount(features.indices, term_weights[tokens.owners])
            totals = np.append(feature_weights, term_weights.sum())
            nonzero = np.flatnonzero(totals)
            group = {
                "toxic": np.full(len(nonzero), label),
                "fold": np.full(len(nonzero), fold_id),
            }
            yield pa.record_batch(
                {"feature": names.take(nonzero), **group, "weight": totals[nonzero]}
            )


def _chunk_text_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Split rows into chunks bounded by the size of the text in their first field."""
    return chunk_by_size(rows, lambda row: sys.getsizeof(row[0]), CHUNK_BYTES)


def _fit_fold_lexicons(counts: DataFrame) -> list[Lexicon]:
    """Return a lexicon fitted on all folds, followed by one for each held-out fold."""
    sizes = counts.filter("feature = ''").first()
    if sizes is None or not sum(sizes.clean):
        return [_EMPTY_LEXICON] * (N_FOLDS + 1)
    toxic, clean = (
        f"aggregate({name}, 0D, (a, b) -> a + b)" for name in ("toxic", "clean")
    )
    odds = sum(sizes.toxic) / sum(sizes.clean)
    z_score = F.expr(f"({toxic} - {odds}D * {clean}) / sqrt({toxic} + {clean})")
    scored_features = counts.filter("feature != ''").withColumn("z_score", z_score)
    top_features = (
        scored_features.orderBy(F.desc("z_score"), "feature")
        .limit(MAX_FEATURES)
        .toArrow()
    )
    names = top_features["feature"].to_pylist()
    class_counts = [
        np.array(top_features[c].to_pylist()).reshape(-1, N_FOLDS)
        for c in ("toxic", "clean")
    ]
    fold_masks = np.vstack([np.ones(N_FOLDS), 1 - np.eye(N_FOLDS)])
    return [
        _fit_lexicon(
            names,
            *(n @ mask for n in class_counts),
            sizes.toxic @ mask,
            sizes.clean @ mask,
        )
        for mask in fold_masks
    ]


def _fit_lexicon(
    names: list[str],
    toxic: np.ndarray,
    clean: np.ndarray,
    toxic_size: float,
    clean_size: float,
) -> Lexicon:
    if not toxic_size or not clean_size:
        return _EMPTY_LEXICON
    toxic_share = toxic_size / (toxic_size + clean_size)
    log_odds = np.log(
        (toxic / toxic_share + PRIOR_DOCUMENTS)
        / (clean / (1 - toxic_share) + PRIOR_DOCUMENTS)
    )
    g_statistic = sum(
        2 * n * np.log((n + 1e-12) / (expected_share * (toxic + clean) + 1e-12))
        for n, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    selected = np.flatnonzero(
        (log_odds >= MIN_LOG_ODDS) & (g_statistic >= MIN_G_STATISTIC)
    )
    # All other words get one background score, as they are rarer in toxic text by the lexicon's share.
    lexicon_share = (
        sum(toxic[i] for i in selected if not names[i].endswith("-")) / toxic_size
    )
    background = min(math.log1p(-min(lexicon_share, 0.5)), -MIN_DRIFT)
    return Lexicon({names[i]: float(log_odds[i]) for i in selected}, background)


def _scan_rows(rows: Iterable[tuple], lexicon: Lexicon) -> Iterator[tuple]:
    for chunk in _chunk_text_rows(rows):
        yield from zip(chunk, lexicon.scan([text for text, *_ in chunk]))


def _scan_held_out(sample: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in _chunk_text_rows(rows):
            for fold, lexicon in enumerate(lexicons):
                held_out = (row for row in chunk if row[2] == fold)
                for (_, toxic, _, weight), (n_words, segments) in _scan_rows(
                    held_out, lexicon
                ):
                    yield toxic, weight, n_words, [
                        segment.score for segment in segments
                    ]

    return map_tuples(
        sample,
        scan_partition,
        "toxic int, weight double, n_words long, scores array<double>",
    )


def _fit_tail_distribution(clean_scans: list[Row]) -> TailDistribution:
    """Fit a peaks-over-threshold model to the rate and median score of segments in non-toxic text.

    The median is robust to outlier texts that repeat one word many times. A pseudo-count of one
    keeps the rate positive, and the decay is capped at 1, its value for true log-odds.
    """
    n_words = 1 + sum(scan.weight * scan.n_words for scan in clean_scans)
    n_peaks = 1 + sum(scan.weight * len(scan.scores) for scan in clean_scans)
    excess = np.median(
        [s - MIN_LOG_ODDS for scan in clean_scans for s in scan.scores] or [0]
    )
    decay = math.log(2) / max(float(excess), math.log(2))
    return TailDistribution(n_peaks / n_words * math.exp(decay * MIN_LOG_ODDS), decay)


def _combine_p_values(
    tail: TailDistribution, scores: Sequence[float], n_words: int
) -> float:
    """Combine a text's segment p-values with Fisher's method, on a log scale."""
    return math.log1p(sum(tail.surprise(s, n_words) for s in scores))


def _fit_logistic_regression(
    scans: list[Row], tail: TailDistribution
) -> tuple[float, float]:
    """Regress the label on the combined p-values, using Newton's method with a small L2 penalty."""
    x = np.array(
        [[1, _combine_p_values(tail, s.scores, s.n_words)] for s in scans]
    ).reshape(-1, 2)
    y = np.array([s.toxic for s in scans])
    weights = np.array([s.weight for s in scans])
    penalty, coefs = 0.1, np.zeros(2)
    for _ in range(30):
        p = _sigmoid(x @ coefs)
        gradient = x.T @ (weights * (y - p)) - penalty * coefs
        coefs += np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + penalty * np.eye(2), gradient
        )
    return tuple(coefs.tolist())


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
