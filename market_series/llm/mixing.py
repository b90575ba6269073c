"""Mix sources to target weights using hierarchical token budgets, in pure Spark SQL."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_series.functions.expressions import named_exprs
from market_series.llm.common.groups import compute_sum, with_shuffled_offsets
from market_series.llm.common.inputs import deduplicate_by_id
from market_series.llm.common.staging import materialise

HIERARCHY_LEVELS = ["domain", "lang", "source"]
UNKNOWN = "unknown"
WORD_COUNT_SQL = r"regexp_count(text, '\\S+')"


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    Weights are relative to a node's siblings. They default to 1, and 0 excludes the node. A weight
    is looked up first by the node's path, such as "web/en", and then by its name alone.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    # Total budget as a multiple of the corpus token count. Ignored if `total_tokens` is set.
    corpus_share: float = 1.0
    total_tokens: int | None = None
    # Maximum number of times a document can be sampled.
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        values = [self.corpus_share, self.total_tokens or 0]
        values += [
            weight
            for level_weights in self.weights
            for weight in level_weights.values()
        ]
        if self.max_epochs < 1 or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights and budgets must be finite and not negative, max_epochs >= 1"
            )

    @property
    def weights(self) -> list[Mapping[str, float]]:
        """The weight mappings, in `HIERARCHY_LEVELS` order."""
        return [self.domain_weights, self.lang_weights, self.source_weights]


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, n_tokens: str = WORD_COUNT_SQL
) -> DataFrame:
    """Sample documents to fill the budget of each leaf in the domain/language/source hierarchy.

    A leaf's documents are concatenated across epochs, with a separate seeded shuffle per epoch,
    and the budget selects a prefix of those tokens. A larger budget therefore only adds samples.
    `n_tokens` is an SQL expression over `docs`. Returns one row per sample: `doc_id, domain, lang,
    source, epoch, position` (token offset within the leaf), `n_tokens, tokens_taken` (smaller only
    for a leaf's last sample) and the leaf's `budget`.

    A null language or source, and the domain of an unmapped source, default to "unknown". Documents
    with no tokens, such as null texts, are never sampled, and long ones are counted in full. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty
    input returns an empty result.
    """
    token_counts = materialise(
        deduplicate_by_id(docs).select(
            "doc_id",
            F.coalesce(
                _map_lookup(config.domain_of, F.col("source")), F.lit(UNKNOWN)
            ).alias("domain"),
            *named_exprs(
                lang=f"coalesce(lang, '{UNKNOWN}')",
                source=f"coalesce(source, '{UNKNOWN}')",
                n_tokens=f"bigint({n_tokens})",
            ),
        )
    ).filter("n_tokens > 0")
    leaves = materialise(
        token_counts.groupBy(HIERARCHY_LEVELS).agg(F.sum("n_tokens").alias("available"))
    )
    budgets = materialise(allocate_leaf_budgets(leaves, config).filter("budget > 0"))
    epoch_expr = "explode(sequence(0, int((budget - 1) DIV available))) AS epoch"
    candidates = token_counts.join(budgets, HIERARCHY_LEVELS).selectExpr(
        "*", epoch_expr
    )
    with_offsets = with_shuffled_offsets(
        candidates,
        [*HIERARCHY_LEVELS, "epoch"],
        "epoch, doc_id",
        "n_tokens",
        "before",
        config.seed,
    )
    return (
        with_offsets.withColumn("position", F.expr("epoch * available + before"))
        .filter("position < budget")
        .withColumn("tokens_taken", F.expr("least(n_tokens, budget - position)"))
        .select(
            "doc_id",
            *HIERARCHY_LEVELS,
            "epoch",
            "position",
            "n_tokens",
            "tokens_taken",
            "budget",
        )
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each included leaf with its `available` tokens and a `budget` rounded to whole tokens.

    Capacities are aggregated bottom-up and budgets are allocated top-down. A node gets less than
    its share only if its whole subtree is exhausted, so a shortfall is redistributed to an
    ancestor's siblings only after the leaf's own siblings are at capacity.
    """
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(config.corpus_share * compute_sum(leaves, "available"))
    for depth, (level, weights) in enumerate(
        zip(HIERARCHY_LEVELS, config.weights), start=1
    ):
        path_weight = _map_lookup(weights, F.concat_ws("/", *HIERARCHY_LEVELS[:depth]))
        weight = F.coalesce(path_weight, _map_lookup(weights, F.col(level)), F.lit(1.0))
        leaves = leaves.withColumn(f"{level}_weight", weight).filter(
            f"{level}_weight > 0"
        )

    allocations = None
    for depth, level in enumerate(HIERARCHY_LEVELS):
        parent_cols = HIERARCHY_LEVELS[:depth]
        nodes = leaves.groupBy(*parent_cols, level).agg(
            *named_exprs(
                weight=f"max({level}_weight)",
                capacity=f"sum(available) * {config.max_epochs}",
            )
        )
        if parent_cols:
            with_parent_budget = nodes.join(allocations, parent_cols)
        else:
            with_parent_budget = nodes.withColumn("budget", F.lit(total_budget))
        allocations = _allocate_sibling_budgets(with_parent_budget, parent_cols, level)
    return leaves.join(allocations, HIERARCHY_LEVELS).selectExpr(
        *HIERARCHY_LEVELS, "available", "bigint(round(budget)) AS budget"
    )


def _allocate_sibling_budgets(
    nodes: DataFrame, parent_cols: list[str], level: str
) -> DataFrame:
    """Split each parent's budget by water-filling: proportional to weight, capped at capacity."""
    partition_spec = f"PARTITION BY {', '.join(parent_cols) or 'budget'}"
    prefix_window = (
        f"{partition_spec} ORDER BY capacity / weight, {level} ROWS UNBOUNDED PRECEDING"
    )
    suffix_window = f"{partition_spec} ORDER BY capacity / weight DESC, {level} DESC ROWS UNBOUNDED PRECEDING"
    # Each rate assumes that exactly the preceding siblings are capped. The true rate is the maximum.
    remaining_expr = f"budget - sum(capacity) OVER ({prefix_window}) + capacity"
    with_rate = nodes.selectExpr(
        "*", f"({remaining_expr}) / sum(weight) OVER ({suffix_window}) AS rate"
    )
    budget_expr = (
        f"least(capacity, weight * max(rate) OVER ({partition_spec})) AS budget"
    )
    return with_rate.selectExpr(*parent_cols, level, budget_expr)


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*(F.lit(x) for item in mapping.items() for x in item)), key
    )
