"""Maintenance jobs for the hit store and the fact table: compaction, reconciliation and visitor erasure."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    current_timestamp,
    greatest,
    lit,
    unix_millis,
)

from footfall.functions.clock import date_of
from footfall.jobs.traffic import build_history_facts
from footfall.operators.flags import (
    HALF_DAY_RULES,
    CountingRules,
    compute_partial_measures,
)
from footfall.operators.history import STORE_ORDER, get_first_hits, get_valid_hits
from footfall.operators.joins import skew_aware_join, measure_size
from footfall.sinks import FolderTable, Table, layouts
from footfall.sinks.folder import ROWS_PER_FILE
from footfall.workspace import checkpoint_eagerly, scratch_space, materialize_to_parquet

log = logging.getLogger(__name__)


def compact_dates(
    history: FolderTable,
    cutoff: date,
    rows_per_file: int = ROWS_PER_FILE,
    meanwhile: Callable[[], None] | None = None,
) -> list[str]:
    """Compact each date partition before ``cutoff`` into large files. Other jobs may load concurrently.

    ``meanwhile`` is called once the partitions are selected; rows that arrive after that stay in their own files.
    Return the superseded folders written by earlier runs, which are left for the table owner to delete.
    """
    fragmented = history.scattered(
        hit_date=[day for day in history.partition_values() if day < cutoff.isoformat()]
    )
    if meanwhile:
        meanwhile()
    history.merge(fragmented, rows_per_file)
    return history.sweep()


def reconcile_facts(
    history: DataFrame,
    facts: Table,
    audit: FolderTable,
    rules: CountingRules = HALF_DAY_RULES,
) -> DataFrame:
    """Reconcile a keyless fact table with the stored hits, and return the differences.

    Without a key, facts are grouped by all six columns to compare expected (``due_rows``) and actual (``stored_rows``)
    counts. Differences are written to ``audit`` first, then only the affected date partitions are overwritten.
    """
    columns = layouts.KEYLESS_FACTS.columns
    fact_date = date_of(unix_millis("date"))
    with scratch_space(history.sparkSession) as materialize:
        expected_facts = materialize(
            build_history_facts(history, rules).select(columns), "due-facts"
        )
        differences = materialize_to_parquet(
            expected_facts.withColumn("is_due", lit(True))
            .unionByName(facts.read().withColumn("is_due", lit(False)))
            .groupBy(columns)
            .agg(
                count_if("is_due").alias("due_rows"),
                count_if(~col("is_due")).alias("stored_rows"),
            )
            .where(col("due_rows") != col("stored_rows")),
            "fact-differences",
        )
        if affected_dates := differences.agg(collect_set(fact_date)).first()[0]:
            audit.append(differences)
            facts.replace_partitions(
                expected_facts.where(fact_date.isin(affected_dates)), day=affected_dates
            )
    return differences


def erase_visitors(
    visitors: DataFrame,
    history: FolderTable,
    facts: Table,
    erasures: FolderTable,
    rules: CountingRules = HALF_DAY_RULES,
) -> DataFrame:
    """Delete all history and fact rows for the ``uvid`` values in ``visitors``. Return the corrected ``row_key``s.

    A remaining hit may now be the first for a shared session or IP address, so ``vv`` and ``newip`` are recomputed.
    Row counts are recorded in ``erasures``. The store is updated last, so a failed run can be retried.
    Superseded files written by this run are deleted; those from earlier runs are logged for the owner to delete.
    """
    history_df = history.read()
    visitor_ids = measure_size(
        checkpoint_eagerly(visitors.select("uvid").dropna().distinct())
    )
    with scratch_space(visitors.sparkSession) as materialize:
        erased = skew_aware_join(
            history_df.select("row_key", "uvid", "ssid", "cip"),
            visitor_ids,
            ["uvid"],
            ["row_key"],
            "left_semi",
        )
        erased = measure_size(materialize(erased, "erased"))
        if not erased.count:
            return layouts.FACTS.no_rows(visitors.sparkSession).select("row_key")
        remaining_history = skew_aware_join(
            history_df, visitor_ids, ["uvid"], ["row_key"], "left_anti"
        )

        def get_affected_hits(join_key: str) -> DataFrame:
            erased_keys = erased.rows.select(join_key).distinct()
            return skew_aware_join(
                get_valid_hits(remaining_history),
                erased_keys,
                [join_key],
                ["row_key"],
                "left_semi",
            )

        session_hits = materialize(
            get_affected_hits("ssid").select(
                *STORE_ORDER, "sstime", "uvid", "ssid", "cip"
            ),
            "sessions",
        )
        first_visit_hits = (
            compute_partial_measures(session_hits, STORE_ORDER, rules=rules)
            .where("vv = 1")
            .select("row_key", "vv")
        )
        first_ip_hits = get_first_hits(
            get_affected_hits("cip"), "cip", "row_key"
        ).selectExpr("row_key", "1 AS newip")
        expected_flags = first_visit_hits.unionByName(
            first_ip_hits, allowMissingColumns=True
        ).groupBy("row_key")
        expected_flags = measure_size(
            materialize(
                expected_flags.agg(
                    F.max("vv").alias("due_vv"), F.max("newip").alias("due_newip")
                ),
                "firsts",
            )
        )

        current_facts = facts.read()
        remaining_facts = current_facts.join(
            erased.hinted, "row_key", "left_anti"
        ).join(expected_flags.hinted, "row_key", "left")
        corrected_keys = materialize_to_parquet(
            remaining_facts.where("vv < due_vv OR newip < due_newip").select("row_key"),
            "corrected-facts",
        )
        counts = [
            erased.count,
            current_facts.join(erased.hinted, "row_key", "left_semi").count(),
            corrected_keys.count(),
        ]
        facts.replace(
            remaining_facts.withColumns(
                {flag: greatest(flag, f"due_{flag}") for flag in ("vv", "newip")}
            )
        )
        audit_record = visitors.sparkSession.range(1).select(
            current_timestamp(), *map(lit, counts)
        )
        erasures.append(audit_record.toDF(*layouts.ERASURES.columns))
        history.replace(remaining_history)
    for table in (history, facts):
        for folder in table.sweep() if isinstance(table, FolderTable) else ():
            log.warning(
                "%s may still hold erased rows; an earlier run wrote it, so it is yours to remove",
                folder,
            )
    return corrected_keys
