"""Tests for token budget allocation against hand-computed values, and for mixture sampling."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import pytest

from market_series.llm.mixing import (
    MixtureConfig,
    allocate_leaf_budgets,
    sample_mixture,
)
from tests.llm import corpus

LEAVES = [
    ("web", "en", "scarce", 10),
    ("web", "en", "sibling", 200),
    ("web", "de", "cousin", 500),
    ("books", "en", "stranger", 5000),
]


@pytest.mark.parametrize(
    ("recipe", "budgets"),
    [
        (MixtureConfig(total_tokens=400), [10, 90, 100, 200]),
        (MixtureConfig(total_tokens=1000), [10, 200, 290, 500]),
        (MixtureConfig(total_tokens=2000), [10, 200, 500, 1290]),
        (MixtureConfig(corpus_share=9, max_epochs=2), [20, 400, 1000, 10_000]),
        (
            MixtureConfig(total_tokens=80, lang_weights={"en": 9, "web/en": 3}),
            [10, 20, 10, 40],
        ),
        (
            MixtureConfig(total_tokens=400, source_weights={"stranger": 0}),
            [10, 190, 200, None],
        ),
    ],
    ids=["siblings", "languages", "domains", "exhausted", "path weight", "excluded"],
)
def test_shortfall_is_reallocated_to_nearest_leaves(spark, recipe, budgets):
    leaves_df = spark.createDataFrame(
        LEAVES, ["domain", "lang", "source", "available"]
    ).coalesce(1)
    actual = {
        row.source: row.budget
        for row in allocate_leaf_budgets(leaves_df, recipe).collect()
    }
    assert [actual.get(leaf[2]) for leaf in LEAVES] == budgets


def test_sample_is_prefix_of_seeded_epoch_permutations(spark):
    rows = [
        (n, "w " * (1 + n % 9), "en", "hot" if n % 10 else "rare") for n in range(400)
    ]
    rows += [
        (500, "w " * 20_000, None, None),
        (501, None, "en", "hot"),
        (502, "", "fr", "hot"),
    ]
    docs_df = corpus.make_dataframe(spark, [*rows, rows[0], (None, "w", "en", "rare")])
    config = MixtureConfig(
        {"hot": "web", "rare": "web"}, {"web": 2}, total_tokens=1500, max_epochs=3
    )

    def sample_by_source(**overrides):
        by_source = defaultdict(list)
        for row in (
            sample_mixture(docs_df, replace(config, **overrides))
            .orderBy("position")
            .collect()
        ):
            by_source[row.source].append(row)
        return by_source

    samples = sample_by_source()
    assert samples.keys() == {"hot", "rare", "unknown"}
    for source_rows in samples.values():
        end_offsets = accumulate(row.tokens_taken for row in source_rows)
        assert [*(row.position for row in source_rows), 500] == [0, *end_offsets]
        assert all(
            row.tokens_taken == row.n_tokens == 1 + row.doc_id % 9
            for row in source_rows[:-1]
        )
    assert set(Counter(row.doc_id for row in samples["hot"]).values()) == {1}
    rare_ids = [row.doc_id for row in samples["rare"]]
    first_epoch = rare_ids[:40]
    second_epoch = rare_ids[40:80]
    assert (
        sorted(first_epoch)
        == sorted(second_epoch)
        == [*range(0, 400, 10)]
        != first_epoch
        != second_epoch
    )

    baseline_ids, larger_budget_ids, reseeded_ids = (
        [row.doc_id for row in result["hot"]]
        for result in (
            samples,
            sample_by_source(total_tokens=3000),
            sample_by_source(seed=1),
        )
    )
    assert larger_budget_ids[: len(baseline_ids)] == baseline_ids != reseeded_ids


def test_empty_input(spark):
    assert (
        sample_mixture(corpus.make_dataframe(spark, []), MixtureConfig()).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(lang_weights={"en": -1})
