"""Connected components of the document link graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from footfall.llm.batches import Columns, map_arrow_batches
from footfall.operators.graphs import connected_components
from footfall.operators.joins import SizedTable, skew_aware_join, measure_size
from footfall.session import MIN_SPLIT_ROWS, get_setting
from footfall.workspace import SaveFn

_PIECES_PER_TASK = 16


def link_components(links: DataFrame, save: SaveFn) -> SizedTable:
    """Map each ``node`` of the materialized ``links(src, dst)`` to its ``component``, omitting the root nodes.

    A component's root is its smallest id. Each task first contracts a bounded partition of the links, leaving one
    link per node and partition. The general distributed algorithm then merges components that span partitions.
    """
    num_partitions = math.ceil(
        links.count()
        / (_PIECES_PER_TASK * get_setting(links.sparkSession, MIN_SPLIT_ROWS))
    )
    partitioned = links.withColumn("task", F.hash("src", "dst")).repartitionById(
        max(1, num_partitions), "task"
    )
    contracted = map_arrow_batches(
        partitioned, "src bigint, dst bigint", _contract_partition
    )
    nodes = (
        connected_components(contracted).drop("size")
        if num_partitions > 1
        else contracted.toDF("node", "component")
    )
    return measure_size(
        save(nodes.where(col("node") != col("component")), "components")
    )


def with_component(
    df: DataFrame, components: SizedTable, id_col: str, output_col: str, spread_by: str
) -> DataFrame:
    """Add ``output_col`` holding the component of the id in ``id_col``."""
    lookup = SizedTable(
        components.rows.toDF(id_col, output_col),
        components.count,
        components.fits_broadcast,
    )
    return skew_aware_join(df, lookup, [id_col], [spread_by]).withColumn(
        output_col, coalesce(output_col, id_col)
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Link each node directly to the smallest node reachable from it within the partition."""
    endpoints = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, links = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    root = np.arange(len(nodes))
    while links.size:
        np.minimum.at(root, links.max(axis=0), links.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        links = root[links]
        links = links[:, links[0] != links[1]]
    yield nodes, nodes[root]
