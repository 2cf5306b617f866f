"""A binary random forest classifier, trained and applied using only DataFrame functions.

Features are an array of small integers. All trees are trained together, one level per job: a grouped aggregation
builds each leaf's histograms, and a cumulative sum over them gives the Gini impurity of every candidate split.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from footfall.llm.columns import array_literal
from footfall.workspace import scratch_space

_LEAF_THRESHOLD = 2**31 - 1
_DRAWS = 1 << 20


@dataclass(frozen=True)
class Node:
    """A tree node. Rows go to node ``left``, or to ``left + 1`` if their ``feature`` exceeds ``threshold``.

    A leaf points to itself. ``share`` is the fraction of the node's training rows with label 1.
    """

    left: int
    share: float
    feature: int = 0
    threshold: int = _LEAF_THRESHOLD


@dataclass(frozen=True)
class Forest:
    """A forest stored as a flat tuple of nodes. The first ``trees`` nodes are the roots."""

    trees: int
    depth: int
    nodes: tuple[Node, ...]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1: the mean positive rate of the leaves that ``features`` reach."""
        roots = sequence(lit(0), lit(self.trees - 1))
        nodes = self._literal()
        votes = aggregate(
            roots,
            lit(0.0),
            lambda acc, root: acc + nodes[self.leaf(features, root)]["share"],
        )
        return votes / self.trees

    def leaf(self, features: Column, root: Column) -> Column:
        """Return the index of the leaf that ``features`` reach from ``root``."""
        nodes = self._literal()

        def descend(node_index: Column, _level: Column) -> Column:
            node = nodes[node_index]
            return node["left"] + (features[node["feature"]] > node["threshold"]).cast(
                "int"
            )

        return aggregate(array_repeat(lit(0), self.depth), root, descend)

    def _literal(self) -> Column:
        element_type = "struct<left: int, share: double, feature: int, threshold: int>"
        return array_literal([asdict(node) for node in self.nodes], element_type)


def train_forest(
    examples: DataFrame,
    trees: int = 24,
    max_depth: int = 8,
    feature_fraction: float = 0.5,
) -> Forest:
    """Fit a forest to ``examples(draw, features, label)``, where ``draw`` is a distinct per-row sampling seed.

    Each tree uses its own Poisson bootstrap sample, and each split a random ``feature_fraction`` of the features.
    All randomness is derived from hashes, so task retries produce the same forest. With no examples, every
    predicted probability is 0.5.
    """
    uniform = pmod(xxhash64("draw", "root"), lit(_DRAWS)) / _DRAWS
    poisson_cdf = [
        sum(math.exp(-1) / math.factorial(k) for k in range(count + 1))
        for count in range(6)
    ]
    weight = sum(
        (uniform >= cumulative_prob).cast("int") for cumulative_prob in poisson_cdf
    )
    with scratch_space(examples.sparkSession) as save:
        samples = save(
            examples.withColumn("root", explode(sequence(lit(0), lit(trees - 1))))
            .groupBy("root", "features")
            .agg(
                F.sum(weight).alias("rows"), F.sum(weight * col("label")).alias("ones")
            )
            .where(col("rows") > 0)
            .repartitionById(
                min(trees, examples.sparkSession.sparkContext.defaultParallelism),
                "root",
            ),
            "bootstrap",
        )
        positive_rates = dict(
            samples.groupBy("root").agg(F.sum("ones") / F.sum("rows")).collect()
        )
        forest = Forest(
            trees,
            0,
            tuple(Node(root, positive_rates.get(root, 0.5)) for root in range(trees)),
        )
        for depth in range(1, max_depth + 1):
            nodes = list(forest.nodes)
            for node_index, split in sorted(
                _find_best_splits(samples, forest, feature_fraction).collect()
            ):
                nodes[node_index] = Node(
                    len(nodes), nodes[node_index].share, split.feature, split.value
                )
                nodes += [
                    Node(len(nodes), split.left_share),
                    Node(len(nodes) + 1, split.right_share),
                ]
            forest = Forest(trees, depth, tuple(nodes))
    return forest


def _find_best_splits(
    samples: DataFrame, forest: Forest, feature_fraction: float
) -> DataFrame:
    """Return the split with the lowest Gini impurity for each impure leaf that its sampled features can split."""
    is_sampled = (
        pmod(xxhash64("leaf", "feature", lit(forest.depth)), lit(_DRAWS))
        < feature_fraction * _DRAWS
    )
    window = Window.partitionBy("leaf", "feature")
    rows, positives, left_rows, left_positives = map(
        col, ("rows", "ones", "left_rows", "left_ones")
    )
    left_rate = left_positives / left_rows
    right_rate = (positives - left_positives) / (rows - left_rows)
    split = struct(
        (
            left_positives * (1 - left_rate)
            + (positives - left_positives) * (1 - right_rate)
        ).alias("impurity"),
        "feature",
        "value",
        left_rate.alias("left_share"),
        right_rate.alias("right_share"),
    )
    return (
        samples.withColumn("leaf", forest.leaf(col("features"), col("root")))
        .select(
            "leaf", "rows", "ones", posexplode("features").alias("feature", "value")
        )
        .where(is_sampled)
        .groupBy("leaf", "feature", "value")
        .agg(F.sum("rows").alias("rows"), F.sum("ones").alias("ones"))
        .repartitionById(
            min(forest.trees, samples.sparkSession.sparkContext.defaultParallelism),
            "leaf",
        )
        .select(
            "leaf",
            "feature",
            "value",
            *[F.sum(name).over(window).alias(name) for name in ("rows", "ones")],
            *[
                F.sum(name).over(window.orderBy("value")).alias(f"left_{name}")
                for name in ("rows", "ones")
            ],
        )
        .where((left_rows < rows) & (positives > 0) & (positives < rows))
        .groupBy("leaf")
        .agg(F.min(split))
    )
