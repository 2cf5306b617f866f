"""Schemas and keys of all output tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from footfall.functions.clock import date_of
from footfall.functions.ids import row_key_time
from footfall.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Layout:
    """A table's flat DDL schema, primary key columns (if any) and partition columns.

    A ``derived`` partition column is computed from other columns. It appears only in paths and is hidden from readers.
    """

    schema: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256(
            repr((self.types, self.key, self.partition_by)).encode()
        ).hexdigest()[:16]

    @property
    def file_order(self) -> list[str]:
        return [*self.partition_by, *(self.key or self.columns)]

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the layout's columns in schema order and cast them to their declared types."""
        return rows.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            ]
        )

    def filed(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the schema and add the derived partition columns."""
        return self.conform(rows).withColumns(
            {name: build_expr() for name, build_expr in self.derived.items()}
        )

    def required_key(self) -> list[str]:
        if not self.key:
            raise ValueError(
                f"this write goes by key, and a table of ({self.schema}) has none"
            )
        return list(self.key)

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).where("false")


_FACT = "date timestamp, pv int, uv int, vv int, newip int, newcust int"
_FACT_SUMS = "pv bigint, uv bigint, vv bigint, newip bigint, newcust bigint"
_KPI = "br double, avgtime double, avgdeep double"
_HIT = (
    "msg_id bigint, received_at timestamp, url string, urlname string, uvid string, ssid string, "
    "sscount string, sstime bigint, cip string"
)

# Hits and invalid records.
# The hit store is partitioned by the date of each row's time cell and, for key range scans, by its row key's date.
DATED_HITS = Layout(
    f"{SCHEMAS['hit_history']}, hit_date date",
    key=("row_key",),
    partition_by=("hit_date",),
)
HISTORY = Layout(
    DATED_HITS.schema,
    ("row_key",),
    ("hit_date", "key_date"),
    {"key_date": lambda: date_of(row_key_time())},
)
HISTORY_WITH_COPIES = Layout(
    f"{DATED_HITS.schema}, copies bigint", DATED_HITS.key, DATED_HITS.partition_by
)
CELL_EXPORT = Layout(
    "row_key string, col_family string, qualifier string, cell_value binary, written_at timestamp, file_no int",
    key=("row_key", "qualifier"),
)
INVALID_HISTORY = Layout(SCHEMAS["hit_history"], key=("row_key",))
HITS = Layout(_HIT, key=("msg_id",))
ROUTED_HITS = Layout(f"{_HIT}, mark_ms bigint, route string", key=("msg_id",))
QUARANTINE = Layout(
    "msg_id bigint, received_at timestamp, reason string, line string", key=("msg_id",)
)
LOG_QUARANTINE = Layout(
    "log_date date, file string, reason string, line string, copies bigint",
    key=("file", "line"),
)

# Traffic. A fact shares its hit's row key in the store, and msg_id is that key's numeric suffix.
FACTS = Layout(f"row_key string, msg_id bigint, {_FACT}", key=("row_key",))
KEYLESS_FACTS = Layout(
    _FACT,
    key=(),
    partition_by=("day",),
    derived={"day": lambda: date_of(unix_millis("date"))},
)
FACT_DIFFERENCES = Layout(f"{_FACT}, due_rows bigint, stored_rows bigint", key=())
ERASURES = Layout(
    "erased_at timestamp, erased_rows bigint, erased_facts bigint, corrected_facts bigint",
    key=(),
)
HOURLY_TRAFFIC = Layout(f"hour_start timestamp, {_FACT_SUMS}", key=("hour_start",))
HALF_DAY_TOTALS = Layout(
    "half_day timestamp, pv bigint, visitors bigint, sessions bigint, ips bigint",
    key=("half_day",),
)
PAGE_SUMMARIES = Layout(
    "urlname string, hit_date date, pv bigint, visitors binary",
    key=("hit_date", "urlname"),
)
RATE_ALERTS = Layout(
    "cip string, minute_start timestamp, hits bigint, visitors bigint, trigger_msg_id bigint",
    key=("cip", "minute_start"),
)

# Sessions and their KPIs.
SESSIONS = Layout(
    "ssid string, hits bigint, pages bigint, start_time timestamp, end_time timestamp, "
    "landing_page string, exit_page string, bounce int",
    key=("ssid",),
)
VISITS = Layout(
    "uvid string, start_time timestamp, end_time timestamp, hits bigint",
    key=("uvid", "start_time"),
)
KPIS = Layout(f"stime timestamp, {_KPI}", key=("stime",))
WINDOW_KPIS = Layout(f"stime timestamp, sessions bigint, {_KPI}", key=("stime",))
RUN_KPIS = Layout(f"run_id bigint, stime timestamp, {_KPI}", key=("run_id",))
RUN_REPORTS = Layout(
    f"run_id bigint, stime timestamp, {_FACT_SUMS}, {_KPI}", key=("run_id",)
)

# Known visitor IDs and IP addresses.
FIRST_OCCURRENCES = Layout(
    "metric string, id_value string, since_ms bigint",
    key=("id_value", "metric", "since_ms"),
)
NEW_ID_FLAGS = Layout("msg_id bigint, newcust int, newip int", key=("msg_id",))
EXPIRED_IDS = Layout(
    "id_kind string, id_value string, hits bigint, last_stored timestamp",
    key=("id_kind", "id_value"),
)
KNOWN_IDS = Layout("id_value string, metric string", key=("id_value", "metric"))
REGISTRY = Layout(
    "id_kind string, id_value string, first_seen timestamp, last_seen timestamp, hits bigint, is_new int, "
    "merged_bits bigint",
    key=("id_kind", "id_value"),
)
ID_FILTER = Layout("word_no bigint, bits bigint, words bigint", key=("word_no",))

ALL = tuple(value for value in list(globals().values()) if isinstance(value, Layout))
