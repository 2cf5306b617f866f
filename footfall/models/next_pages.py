"""Recommend next pages from page transition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)

from footfall.functions.clock import Instant, epoch_ms
from footfall.functions.pages import page_section
from footfall.operators.joins import skew_aware_join
from footfall.operators.navigation import links, get_page_nodes
from footfall.workspace import checkpoint_eagerly

# Weight of the section-level prior, as an equivalent number of page-level transitions.
_SECTION_WEIGHT = 20.0

# Weight of site-wide popularity, small enough that it only backfills empty recommendation slots.
_SITE_WEIGHT = 1e-6


def suggest_next_pages(hits: DataFrame, cutoff: Instant, top_k: int = 3) -> DataFrame:
    """Rank the ``top_k`` most likely next pages for each page seen before ``cutoff``, excluding the page itself.

    Transitions are sparse for most pages, so page-level counts are smoothed with section-level counts,
    with site-wide popularity as the final fallback.
    """
    train_hits = hits.where(col("sstime") < epoch_ms(cutoff))
    # Add a zero-weight self-loop to every page, so pages without transitions are included.
    self_loops = get_page_nodes(train_hits).selectExpr(
        "node AS src", "node AS dst", "0L AS weight"
    )
    transitions = checkpoint_eagerly(
        links(train_hits)
        .unionByName(self_loops)
        .withColumn("section", page_section("src"))
    )
    pages = transitions.where(col("weight") == 0).select("src", "section")

    # Take one extra candidate per list, because self-recommendations are filtered out below.
    popularity = transitions.groupBy("dst").agg(F.sum("weight").alias("weight"))
    top_pages = popularity.orderBy(desc("weight"), "dst").take(top_k + 1)
    site_candidates = pages.select(
        "src",
        posexplode(lit([row.dst for row in top_pages]).cast("array<string>")).alias(
            "place", "dst"
        ),
    ).select("src", "dst", (_SITE_WEIGHT / (col("place") + 1)).alias("score"))
    section_candidates = skew_aware_join(
        pages,
        _top_section_transitions(transitions, top_k + 1),
        ["section"],
        ["src"],
        "inner",
    ).select("src", inline("habits"))
    rank_window = Window.partitionBy("src").orderBy(desc("score"), "dst")
    return (
        transitions.select("src", "dst", col("weight").alias("score"))
        .unionByName(section_candidates)
        .unionByName(site_candidates)
        .where(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(F.sum("score").alias("score"))
        .withColumn("choice_no", row_number().over(rank_window))
        .where(col("choice_no") <= top_k)
        .selectExpr("src AS urlname", "choice_no", "dst AS next_page")
    )


def _top_section_transitions(transitions: DataFrame, top_k: int) -> DataFrame:
    """Return each section's ``top_k`` destinations as ``habits``, scored by their share of its transitions."""
    dst_counts = (
        transitions.where(col("weight") > 0)
        .groupBy("section", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    section_totals = dst_counts.groupBy("section").agg(F.sum("weight").alias("total"))
    rank_window = Window.partitionBy("section").orderBy(desc("weight"), "dst")
    candidate = struct(
        "dst", (col("weight") / col("total") * _SECTION_WEIGHT).alias("score")
    )
    return (
        dst_counts.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_k)
        .join(section_totals, "section")
        .groupBy("section")
        .agg(collect_list(candidate).alias("habits"))
    )
