"""Bootstrapping on a bipartite graph of patterns and the instances that they match.

Based on Agichtein and Gravano, "Snowball" (2000): each round scores patterns against the known
instances, then uses the trusted patterns to discover new instances.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize, materialize_counting, release


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for accepting patterns and instances.

    A pattern's confidence for a kind is the summed confidence of its instances of that kind,
    divided by one plus its weighted instance count. Instances of that kind have weight 1, other
    known instances ``negative_weight``, and unknown instances ``unknown_weight``. A pattern is
    trusted once it reaches ``min_support`` distinct instances of the kind and ``min_confidence``.
    Discovered instances are at most ``rounds`` steps from a seed, which limits semantic drift.
    """

    rounds: int = 4
    min_support: int = 5
    min_confidence: float = 0.8
    negative_weight: float = 2.0
    unknown_weight: float = 0.1


def discover_instances(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``value, kind, confidence, round`` for the seeds (round 0) and discovered instances.

    ``edges`` has columns ``pattern`` and ``value``; it is deduplicated so that copies of a text
    add no evidence. ``seeds`` has columns ``value`` and ``kind``. A null kind marks a negative
    example, which is never discovered. A value with several candidate kinds gets the most likely
    one, with ties going to the first by name.
    """
    edges = edges.select("pattern", "value").distinct()
    # A pattern needs more than min_support instances to discover a new one.
    pattern_sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    eligible_patterns = pattern_sizes.where(F.col("size") > config.min_support)
    graph = materialize(join_skewed(edges, eligible_patterns, ["pattern"]))
    known = materialize(
        seeds.groupBy("value").agg(
            F.min("kind").alias("kind"),
            F.lit(1.0).alias("confidence"),
            F.lit(0).alias("round"),
        )
    )
    for round_no in range(1, config.rounds + 1):
        candidates = _score_instances(
            graph, _find_trusted_patterns(graph, known, config)
        )
        new = candidates.join(known, "value", "left_anti").withColumn(
            "round", F.lit(round_no)
        )
        previous = known
        known, counts = materialize_counting(
            known.unionByName(new), new=F.col("round") == round_no
        )
        release(previous)
        if not counts["new"]:
            break
    release(graph)
    return known.where("kind IS NOT NULL")


def _find_trusted_patterns(
    graph: DataFrame, known: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each trusted ``pattern``, the ``kind`` with the most evidence, and ``confidence``."""
    by_kind = (
        join_skewed(graph, known, ["value"])
        .groupBy("pattern", "size", "kind")
        .agg(
            F.round(F.sum("confidence"), 9).alias("evidence"),
            F.count("*").alias("support"),
        )
    )
    by_pattern = by_kind.groupBy("pattern", "size").agg(
        F.max(F.struct("evidence", "support", "kind")).alias("best"),
        F.sum("support").alias("known"),
    )
    support = F.col("best.support")
    negative_penalty = config.negative_weight * (F.col("known") - support)
    unknown_penalty = config.unknown_weight * (F.col("size") - F.col("known"))
    confidence = F.col("best.evidence") / (
        support + negative_penalty + unknown_penalty + 1
    )
    is_trusted = (support >= config.min_support) & (confidence >= config.min_confidence)
    trusted_patterns = by_pattern.where(is_trusted & F.col("best.kind").isNotNull())
    return trusted_patterns.select(
        "pattern", "best.kind", confidence.alias("confidence")
    )


def _score_instances(graph: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Return the most likely kind and its confidence for each value that trusted patterns match.

    The confidence is the probability that at least one of those patterns is correct (noisy-OR).
    """
    error_probability = F.round(F.exp(F.sum(F.log1p(-F.col("confidence")))), 9)
    return (
        join_skewed(graph, trusted_patterns, ["pattern"])
        .groupBy("value", "kind")
        .agg(error_probability.alias("doubt"))
        .groupBy("value")
        .agg(F.min(F.struct("doubt", "kind")).alias("best"))
        .select("value", "best.kind", (1 - F.col("best.doubt")).alias("confidence"))
    )
