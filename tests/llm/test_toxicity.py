"""Tests for maximal segment search and for the toxicity model on unseen documents."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from market_series.llm import toxicity
from market_series.llm.segments import TailDistribution, find_maximal_segments
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic nonsense words used as placeholders for insults.
TOXIC_WORDS = ["zorblax", "zorblint", "quexol", "vrynth"]


def make_document(seed, is_toxic):
    rng = random.Random(seed)
    words = corpus.random_words(seed, rng.randrange(30, 300))
    for _ in range(3 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_document(n, n % 6 == 0)) for n in range(600)]
    rows += [(n, f"{rows[0][1]} {n}") for n in range(600, 3000, 6)]
    labels = [(n, int(n % 6 == 0)) for n, _ in rows]
    labels += [(1, None), (None, 1), (-9, 1), (6, 0), (2, 0)]
    docs_df = corpus.make_dataframe(spark, [*rows, rows[1], (-1, None)])
    return toxicity.fit(
        docs_df, spark.createDataFrame([*labels, (-1, 0)], LABELS_SCHEMA)
    )


def test_classifies_unseen_documents(spark, model):
    docs_df = corpus.make_dataframe(
        spark, [(n, make_document(n, n % 2)) for n in range(5000, 5200)]
    )
    filtered_rows = toxicity.drop_toxic(docs_df, model).collect()
    assert {row.doc_id for row in filtered_rows} == set(range(5000, 5200, 2))


def test_filtering_matches_scores_on_edge_case_rows(spark, model):
    texts = [
        make_document(7001, True),
        make_document(7002, False),
        " ".join(corpus.random_words(0, 15_000)),
    ]
    docs_df = corpus.make_dataframe(spark, corpus.with_edge_case_rows(texts))
    filtered_df = toxicity.drop_toxic(docs_df, model)
    below_threshold_df = toxicity.score(docs_df, model).filter(
        f"score < {toxicity.TOXICITY_THRESHOLD}"
    )
    assert filtered_df.columns == docs_df.columns
    for result_df in (filtered_df, below_threshold_df):
        assert sorted(row.doc_id for row in result_df.collect()) == [-3, -2, -1, 1, 2]


def test_filtering_evaluates_udf_once_without_shuffle(spark, model, capsys):
    toxicity.drop_toxic(
        corpus.make_dataframe(spark, [(1, "ba"), (2, "de")]), model
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_duplicated_toxic_text_does_not_bias_benign_words(spark, model):
    benign_text = " ".join(
        word for word in make_document(0, True).split() if word not in TOXIC_WORDS
    )
    assert (
        toxicity.score(corpus.make_dataframe(spark, [(1, benign_text)]), model)
        .first()
        .score
        < 0.1
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = " ".join(corpus.random_words(0, 15_000))
    text = f"İ😀 Quexol ba vrynth, {filler} ZORBLAXES de quexol"
    docs_df = corpus.make_dataframe(spark, corpus.with_edge_case_rows([text, "ba"]))
    scored_rows = toxicity.score(docs_df, model).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert sorted(row.doc_id for row in scored_rows) == [-3, -2, -1, 0, 1, 1 << 40]
    passages = [text[passage.start : passage.end] for passage in by_id[0].passages]
    assert passages == ["Quexol ba vrynth,", "ZORBLAXES de quexol"]
    assert by_id[0].score == by_id[1 << 40].score > 0.9
    assert 0 < by_id[-1].score == by_id[-2].score == by_id[1].score < 0.1


@pytest.mark.parametrize("rows", [[], [(1, "ba de"), (2, "fi")]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, rows):
    docs_df = corpus.make_dataframe(spark, rows)
    fitted_model = toxicity.fit(docs_df, spark.createDataFrame([(1, 0)], LABELS_SCHEMA))
    assert toxicity.drop_toxic(docs_df, fitted_model).count() == len(rows)


def best_segments(scores, start, end):
    spans = combinations(range(start, end + 1), 2)
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    return [
        *best_segments(scores, start, a),
        (a, b, total),
        *best_segments(scores, b, end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, dtype=float)) == best_segments(
        scores, 0, len(scores)
    )


def test_same_score_is_less_significant_in_longer_text():
    tail = TailDistribution(rate=1e-3, decay=1.0)
    assert tail.p_value(9, 100) < tail.p_value(3, 100) < tail.p_value(3, 10_000) < 1
