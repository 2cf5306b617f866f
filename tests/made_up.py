"""Test data builders. All IDs, addresses and log lines are synthetic, including the malformed ones."""

from __future__ import annotations

import itertools
import os
import random
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import DAY_MS, HALF_DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from footfall.operators.history import get_valid_hits
from footfall.sources.queue import FolderQueue
from footfall.sources.tables import CELLS

MIDNIGHT_MS = epoch_ms("2024-01-02")

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_CELL_TYPE = pa.struct(
    {"col_family": _TEXT, "qualifier": _TEXT, "cell_value": pa.binary()}
)
_SCHEMAS = {
    "hit_history": {
        "row_key": _TEXT,
        **dict.fromkeys(CELLS, _TEXT),
        "stored_at": _TIME,
    },
    "hit_messages": {"msg_id": _NUMBER, "received_at": _TIME, "line": _TEXT},
    "history_puts": {
        "put_id": _NUMBER,
        "row_key": _TEXT,
        "written_at": _TIME,
        "cells": pa.list_(_CELL_TYPE),
    },
    "scan_requests": {
        "request_id": _NUMBER,
        "id_kind": _TEXT,
        "id_value": _TEXT,
        "end_time": _TEXT,
    },
    "lookup_requests": {"lookup_id": _NUMBER, "qualifier": _TEXT, "wanted": _TEXT},
    "visitor_labels": {"uvid": _TEXT, "is_robot": pa.bool_(), "labeled_at": _TIME},
    "kpi_runs": {"run_id": _NUMBER, "due_at": _TIME, "fired_at": _TIME},
}

_id_counter = itertools.count(1_000_000)


def make_visitor_id(number: int) -> str:
    return f"{number:020d}"


def session(number: int) -> str:
    return f"{number:010d}"


def at_minute(minutes: float) -> int:
    """Return ``MIDNIGHT_MS`` plus the given number of minutes, in epoch milliseconds."""
    return MIDNIGHT_MS + int(minutes * MINUTE_MS)


def make_hit(sstime, **cells) -> dict:
    """Build the seven cells of a hit, using defaults for any not provided."""
    defaults = {
        "url": "http://site.example/",
        "urlname": "/a",
        "uvid": make_visitor_id(1),
        "ssid": session(1),
        "sscount": "0",
    }
    return {
        **defaults,
        "cip": "192.0.2.1",
        **cells,
        "sstime": None if sstime is None else str(sstime),
    }


def line(sstime, **cells) -> str:
    cells = make_hit(sstime, **cells)
    session_field = f"{cells['ssid']}_{cells['sscount']}_{cells['sstime']}"
    return "|".join(
        [
            cells["url"],
            cells["urlname"],
            *"x" * 11,
            cells["uvid"],
            session_field,
            cells["cip"],
        ]
    )


def make_message(
    msg_id: int, text: str | None, received_ms: int = MIDNIGHT_MS + DAY_MS
) -> dict:
    return {"msg_id": msg_id, "received_at": received_ms * 1000, "line": text}


def messages(*lines: str | None, first_id: int = 1) -> list[dict]:
    return [make_message(msg_id, text) for msg_id, text in enumerate(lines, first_id)]


def make_stored_row(
    sstime, stored_ms: int | None = None, row_key: str | None = None, **cells
) -> dict:
    """Build a ``hit_history`` row whose storage time defaults to its event time."""
    cells = make_hit(sstime, **cells)
    stored_ms = (
        stored_ms
        if stored_ms is not None
        else sstime if isinstance(sstime, int) else MIDNIGHT_MS
    )
    key = row_key or f"{sstime}_{cells['uvid']}_{cells['ssid']}_{next(_id_counter)}"
    return {"row_key": key, **cells, "stored_at": stored_ms * 1000}


def arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow(table_name, rows))


def make_hits_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return get_valid_hits(make_df(spark, "hit_history", rows))


def make_session_hits(ssid: int, *pages: str) -> list[dict]:
    """Build history rows for a session that visits the given pages one second apart."""
    return [
        make_stored_row(MIDNIGHT_MS + 1000 * index, ssid=session(ssid), urlname=page)
        for index, page in enumerate(pages)
    ]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet and return the directory path. Tables not provided are written empty."""
    for table_name in _SCHEMAS:
        pq.write_table(
            arrow(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


class QueueFeeder:
    """Write test messages to a folder queue, one file per micro-batch."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.queue = FolderQueue(str(folder), files_per_batch=1)
        self._seconds = itertools.count(int(time.time()) - 10_000)

    def send(self, rows: list[dict]) -> None:
        mtime = next(self._seconds)
        temp_path = self.folder / f"_{mtime}.parquet"
        pq.write_table(arrow("hit_messages", rows), temp_path)
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self.folder / f"{mtime}.parquet")


_EDGE_CASE_VISITOR_IDS = [
    "",
    "undefined",
    "123",
    ".*",
    f" {make_visitor_id(1)}",
    f"{make_visitor_id(1)}\n",
    "１" * 20,
    "a_b",
]
_EDGE_CASE_SESSION_IDS = ["", "301", f"{session(1)}\n"]
_IP_ADDRESSES = [
    "unknown",
    "",
    "2001:DB8::1",
    "2001:db8::1",
    *[f"192.0.2.{host}" for host in range(60)],
]
_PAGES = [
    "/cart",
    "/checkout",
    "/thanks",
    "",
    "/INDEX",
    "/index ",
    "/a > /b",
    "/a",
    "/b",
    "/café",
    "/café",
]
_PAGES += ["/￮", "/\U0001f600", *[f"/item/tools/{number}" for number in range(8)]]
_TIME_OFFSETS_MS = [
    0,
    0,
    1,
    -1,
    59_999,
    MINUTE_MS,
    30 * MINUTE_MS,
    30 * MINUTE_MS + 1,
    HOUR_MS,
    5 * HOUR_MS,
    -5 * HOUR_MS,
]
_HOT_TIMESTAMPS_MS = [
    epoch_ms(text)
    for text in (
        "2024-03-08 20:00",
        "2024-03-10 05:00",
        "2024-03-10 16:00",
        "2024-03-11",
    )
]


def _generate_edge_case_hit(rng: random.Random) -> dict:
    """Generate a hit with skewed or malformed IDs and a timestamp on or near the boundaries the metrics use."""

    def sample_value(hot_value: str, edge_cases: list[str], regular_value: str) -> str:
        return rng.choices(
            [hot_value, rng.choice(edge_cases), regular_value], [4, 1, 5]
        )[0]

    base_ms = rng.choice(
        [
            rng.choice(_HOT_TIMESTAMPS_MS),
            epoch_ms("2024-02-27") + rng.randrange(36) * HALF_DAY_MS,
        ]
    )
    sstime = (
        base_ms
        + rng.choice(_TIME_OFFSETS_MS)
        + rng.choice([0, 0, rng.choice(_TIME_OFFSETS_MS), rng.randrange(HOUR_MS)])
    )
    if rng.random() < 0.15:
        return make_hit(
            _HOT_TIMESTAMPS_MS[0] - HOUR_MS,
            cip="198.51.100.7",
            urlname=rng.choice(["/index", "/cart"]),
        )
    return make_hit(
        f"{rng.choices([sstime, sstime + 365 * DAY_MS, 5, 9_999_999_999_999], [200, 1, 1, 1])[0]:013d}",
        uvid=sample_value(
            make_visitor_id(1),
            _EDGE_CASE_VISITOR_IDS,
            make_visitor_id(rng.randrange(60)),
        ),
        ssid=sample_value(
            session(1), _EDGE_CASE_SESSION_IDS, session(rng.randrange(200))
        ),
        cip=sample_value("198.51.100.7", _IP_ADDRESSES, rng.choice(_IP_ADDRESSES)),
        urlname=sample_value("/index", _PAGES, rng.choice(_PAGES)),
    )


def generate_edge_case_messages(seed: int = 1, count: int = 400) -> list[dict]:
    """Generate messages in queue order, with resends, malformed lines, negative IDs and out-of-order arrival times."""
    rng = random.Random(seed)
    rows = []
    msg_id = -5_000
    for _ in range(count):
        msg_id += rng.choice([1, 1, 2, 10_000])
        cells = _generate_edge_case_hit(rng)
        valid_line = line(**cells)
        edge_case_lines = [
            None,
            "",
            "|" * 20,
            valid_line + "||",
            valid_line + "|more",
            valid_line.rpartition("|")[0] + "|",
            valid_line[:40],
        ]
        edge_case_times = ["", "_", "abc", "+170000000000", cells["sstime"] + "_x"]
        edge_case_lines += [
            line(**{**cells, "sstime": text}) for text in edge_case_times
        ]
        text = rng.choice(edge_case_lines) if rng.random() < 0.15 else valid_line
        delay_ms = rng.choice(
            [
                0,
                1,
                7 * DAY_MS,
                7 * DAY_MS + 1,
                -10 * MINUTE_MS,
                -10 * MINUTE_MS - 1,
                HOUR_MS,
            ]
        )
        clamped_ms = min(
            max(int(cells["sstime"]), epoch_ms("2024-02-26")), epoch_ms("2024-03-20")
        )
        received_us = (clamped_ms + delay_ms) * 1000 + rng.choice([0, 0, 999])
        rows.append({"msg_id": msg_id, "received_at": received_us, "line": text})
    return rows


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write a skewed dataset with many nulls and ties. In each key column, one value covers a third of all hits."""
    rng, history = random.Random(seed), []
    for index in range(900):
        cells = _generate_edge_case_hit(rng)
        stored_ms = min(int(cells["sstime"]), epoch_ms("2024-03-20")) + rng.choice(
            [0, 0, 1, -1, HOUR_MS, 2 * DAY_MS]
        )
        key = f"{cells['sstime']}_{cells['uvid']}_{cells['ssid']}_{index}"
        row = {
            "row_key": key,
            **cells,
            "stored_at": stored_ms * 1000 + rng.choice([0, 0, 999]),
        }
        if rng.random() < 0.1:
            row.update(
                rng.choice(
                    [
                        {rng.choice(CELLS): None},
                        {"sstime": rng.choice(["0", "", "+170992800000"])},
                    ]
                )
            )
        history.append(row)

    message_rows = generate_edge_case_messages(seed)
    message_rows += rng.sample(message_rows, 30)
    rng.shuffle(message_rows)

    scans, lookups = [], []
    for index, row in enumerate(rng.choices(history, k=200)):
        id_kind = rng.choice(["uvid", "uvid", "ssid", "ssid", "UVID", None])
        end_time = rng.choice(
            [
                row["sstime"],
                row["sstime"],
                str(int(row["row_key"][:13]) + 1),
                "now",
                None,
            ]
        )
        scans.append(
            {
                "request_id": index,
                "id_kind": id_kind,
                "id_value": row.get(id_kind, ".*"),
                "end_time": end_time,
            }
        )
        qualifier = rng.choice(["uvId", "uvId", "cip", "agent", None, *CELLS])
        lookup_value = rng.choice(
            [row.get(str(qualifier).lower()), row["cip"], "never stored"]
        )
        lookups.append(
            {"lookup_id": index, "qualifier": qualifier, "wanted": lookup_value}
        )

    start_times_us = [
        (base_ms + offset_ms) * 1000 + rng.choice([0, 999])
        for base_ms in _HOT_TIMESTAMPS_MS
        for offset_ms in _TIME_OFFSETS_MS
    ]
    runs = [
        {"run_id": index, "fired_at": start_us}
        for index, start_us in enumerate([*start_times_us, None, 0])
    ]
    labels = [
        {
            "uvid": make_visitor_id(rng.randrange(70)),
            "is_robot": rng.choice([True, False, None]),
            "labeled_at": labeled_ms * 1000,
        }
        for labeled_ms in rng.choices(
            [epoch_ms("2024-03-27") - 1, epoch_ms("2024-03-27")], k=80
        )
    ]
    return write_tables(
        data_dir,
        hit_history=history,
        hit_messages=message_rows,
        scan_requests=scans,
        lookup_requests=lookups,
        kpi_runs=runs,
        visitor_labels=labels,
    )
