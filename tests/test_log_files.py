"""Tests for loading text logs. All lines, including the malformed ones, are synthetic."""

import gzip
from datetime import date

import pytest

from footfall.jobs import log_files
from footfall.sinks import FolderTable, layouts
from footfall.sources.log_files import read_log_files
from tests.compare import assert_rows_equal
from tests.made_up import at_minute, line, make_visitor_id

JAN_1, JAN_2, JAN_3 = (date(2024, 1, day) for day in (1, 2, 3))


class LogLoadHarness:
    def __init__(self, spark, folder):
        self.spark, self.logs = spark, folder / "logs"
        self.history = FolderTable(spark, str(folder / "history"), layouts.HISTORY)
        self.quarantine = FolderTable(
            spark, str(folder / "quarantine"), layouts.LOG_QUARANTINE
        )

    def log(self, log_date, filename, *lines):
        path = self.logs / f"log_date={log_date}" / filename
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(f"{text}\n" for text in lines).encode()
        path.write_bytes(
            gzip.compress(content) if filename.endswith(".gz") else content
        )

    def load(self, *dates):
        lines_df = read_log_files(self.spark, str(self.logs), dates)
        return log_files.load_lines(
            lines_df, self.history, self.quarantine, since=min(dates, default=None)
        )


@pytest.fixture
def site(spark, tmp_path):
    return LogLoadHarness(spark, tmp_path)


def test_keeps_duplicate_lines_and_quarantines_malformed_lines_with_source_file(site):
    site.log(
        JAN_2,
        "a.log",
        line(at_minute(1)),
        line(at_minute(1)),
        "cut off",
        "cut off",
        line(at_minute(-1), url='"\\'),
    )
    site.log(
        JAN_2,
        "b.log.gz",
        line(at_minute(1)),
        line(at_minute(2), uvid=make_visitor_id(2)),
        "",
    )
    site.log(JAN_3, "a.log", line(at_minute(1)))
    assert_rows_equal(
        site.load(),
        [
            (JAN_2, JAN_2, 4, 2, 1, 1),
            (JAN_2, JAN_1, 1, 1, 1, 1),
            (JAN_3, JAN_2, 1, 1, 1, 1),
        ],
    )
    assert site.history.read().select("row_key").distinct().count() == 6
    malformed_df = site.quarantine.read().selectExpr(
        "substring_index(file, '/', -1)", "reason", "line", "copies"
    )
    assert_rows_equal(
        malformed_df,
        [
            ("a.log", "too_few_fields", "cut off", 2),
            ("b.log.gz", "too_few_fields", "", 1),
        ],
    )


def test_reloading_partition_appends_only_new_data(site):
    site.log(JAN_2, "a.log", line(at_minute(1)), "cut off")
    site.log(JAN_3, "a.log", line(at_minute(1)))
    site.load(JAN_2)
    assert_rows_equal(site.load(JAN_2), [])
    site.log(JAN_2, "straggler.log", line(at_minute(1)))
    assert_rows_equal(site.load(JAN_2), [(JAN_2, JAN_2, 1, 1, 1, 1)])
    assert (site.history.read().count(), site.quarantine.read().count()) == (2, 1)


def test_stores_every_copy_of_heavily_duplicated_line(site, monkeypatch):
    monkeypatch.setattr(log_files, "_COPIES_PER_TASK", 10)
    site.log(JAN_2, "a.log", *[line(at_minute(1))] * 95, *[line(at_minute(2))] * 10)
    site.load()
    assert (
        site.history.read().count()
        == site.history.read().select("row_key").distinct().count()
        == 105
    )


def test_missing_date_loads_nothing_but_missing_root_raises(site):
    with pytest.raises(FileNotFoundError):
        site.load()
    site.log(JAN_2, "a.log", line(at_minute(1)))
    assert_rows_equal(site.load(JAN_3), [])
