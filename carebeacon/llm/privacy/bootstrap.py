"""Learn context patterns from seed identifiers and use them to discover new identifiers.

Patterns and values form a bipartite graph over which confidence is propagated iteratively. See
Agichtein and Gravano, "Snowball: Extracting Relations from Large Plain-Text Collections" (2000).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    expr,
    inline,
    lit,
    log1p,
    struct,
)

from carebeacon.llm.privacy.mentions import extract_phrase_hashes
from carebeacon.llm.support.keys import MAX_BROADCAST_KEYS
from carebeacon.operators.joins import join_many_to_one
from carebeacon.sources.scratch import materialize

_PATTERN_KEY_COLUMNS = ["side", "phrase_hash"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for accepting context patterns.

    A pattern needs at least `min_support` distinct known values and a confidence of at least
    `min_confidence`. Its known values are positive evidence. Negative evidence is every occurrence
    of its phrase next to ordinary text anywhere in the corpus, plus each of its unknown values
    weighted by `unknown_weight`. A discovered value has at most `decay` times the confidence of a
    seed. Iteration stops when no new values are found, or after `max_iterations`, which limits
    semantic drift from the seeds.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    unknown_weight: float = 0.25
    decay: float = 0.9
    max_iterations: int = 4


def bootstrap_identifiers(
    texts: DataFrame, mentions: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the `value`, `kind` and `confidence` of all seed and discovered identifiers.

    A discovered value is assigned the dominant kind of its highest-confidence pattern.
    """
    seeds = materialize(
        seeds.groupBy("value").agg(
            F.min("kind").alias("kind"), lit(1.0).alias("confidence")
        )
    )
    edges = _build_value_pattern_edges(texts, mentions, settings)
    known_values, n_discovered = seeds, 0
    for _ in range(settings.max_iterations):
        patterns = materialize(_select_trusted_patterns(edges, known_values, settings))
        if patterns.isEmpty():
            break
        supported_values = _find_supported_values(edges, patterns, settings)
        discovered = materialize(supported_values.join(seeds, "value", "left_anti"))
        known_values = seeds.unionByName(discovered)
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return known_values


def _build_value_pattern_edges(
    texts: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Build one edge per (value, pattern), pruning patterns that can never meet the thresholds."""
    edges = materialize(
        mentions.select("value", inline("patterns"))
        .groupBy(*_PATTERN_KEY_COLUMNS, "value")
        .count()
    )
    supported_patterns = materialize(
        edges.groupBy(*_PATTERN_KEY_COLUMNS)
        .agg(count("*").alias("n_values"), F.sum("count").alias("n_mentions"))
        .filter(col("n_values") >= settings.min_support)
    )
    occurrences = extract_phrase_hashes(texts)
    if supported_patterns.count() <= MAX_BROADCAST_KEYS:
        supported_hashes = broadcast(supported_patterns.select("phrase_hash"))
        occurrences = occurrences.join(supported_hashes, "phrase_hash", "left_semi")
    candidate_patterns = materialize(
        supported_patterns.join(
            occurrences.groupBy("phrase_hash").count(), "phrase_hash", "left"
        )
        .select(
            *_PATTERN_KEY_COLUMNS,
            "n_values",
            expr("greatest(count - n_mentions, 0) AS n_ordinary")
        )
        .filter(
            _compute_confidence(col("n_values"), settings) >= settings.min_confidence
        )
    )
    return materialize(
        join_many_to_one(edges.drop("count"), candidate_patterns, _PATTERN_KEY_COLUMNS)
    )


def _select_trusted_patterns(
    edges: DataFrame, known_values: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    group_columns = [*_PATTERN_KEY_COLUMNS, "n_values", "n_ordinary"]
    return (
        join_many_to_one(edges, known_values, "value")
        .groupBy(*group_columns, "kind")
        .agg(
            count("*").alias("support"),
            _deterministic_sum(col("confidence")).alias("evidence"),
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("support").alias("support"),
            F.sum("evidence").cast("double").alias("evidence"),
            F.max(struct("evidence", "kind"))["kind"].alias("kind"),
        )
        .filter(col("support") >= settings.min_support)
        .select(
            *_PATTERN_KEY_COLUMNS,
            "kind",
            _compute_confidence(col("evidence"), settings).alias("confidence")
        )
        .filter(col("confidence") >= settings.min_confidence)
    )


def _find_supported_values(
    edges: DataFrame, patterns: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    false_positive_prob = exp(_deterministic_sum(log1p(-col("confidence"))))
    return (
        join_many_to_one(
            edges.select(*_PATTERN_KEY_COLUMNS, "value"), patterns, _PATTERN_KEY_COLUMNS
        )
        .groupBy("value")
        .agg(
            F.max(struct("confidence", "kind"))["kind"].alias("kind"),
            (settings.decay * (1 - false_positive_prob)).alias("confidence"),
        )
    )


def _compute_confidence(evidence: Column, settings: BootstrapConfig) -> Column:
    unknown_penalty = settings.unknown_weight * (col("n_values") - evidence)
    return evidence / (evidence + unknown_penalty + col("n_ordinary") + 1)


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that, unlike with doubles, the result does not depend on row order."""
    return F.sum(values.cast("decimal(18, 9)"))
