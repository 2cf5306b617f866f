"""Tests for log line parsing. The malformed lines are synthetic."""

import random

from footfall.operators.parsing import get_malformed_lines, parse_hits, split_lines
from footfall.operators.repairs import repair_lines
from footfall.sources.queue import parse_kafka_records
from footfall.sources.tables import CELLS
from tests.compare import assert_rows_equal
from tests.made_up import (
    MIDNIGHT_MS,
    make_df,
    line,
    make_message,
    messages,
    session,
    make_visitor_id,
)


def test_malformed_lines_get_expected_rejection_reason(spark):
    valid_line = line(MIDNIGHT_MS)
    cases = [
        (None, "too_few_fields"),
        ("", "too_few_fields"),
        ("|" * 30, "too_few_fields"),
        (valid_line.rpartition("|")[0], "too_few_fields"),
        (line(MIDNIGHT_MS, cip=""), "too_few_fields"),
        (line(MIDNIGHT_MS, cip="|||"), "too_few_fields"),
        (line(""), "bad_session_field"),
        (line("__"), "bad_session_field"),
        ("title with a | in it" + valid_line, "bad_session_field"),
        (line("_x"), "bad_time"),
        (line(MIDNIGHT_MS // 1000), "bad_time"),
        (line(f"+{MIDNIGHT_MS // 10}"), "bad_time"),
        (line(f" {MIDNIGHT_MS}"), "bad_time"),
        (line(f"{MIDNIGHT_MS}\n"), "bad_time"),
        (line("１" * 13), "bad_time"),
        (line("170000000000."), "bad_time"),
        (line("1.7000000e+12"), "bad_time"),
        (line("-170000000000"), "bad_time"),
        (line("0000000000005"), None),
        (valid_line, None),
        (valid_line + "|||", None),
        (line(MIDNIGHT_MS, cip="|extra"), None),
        (line(f"{MIDNIGHT_MS}__more_"), None),
    ]
    split_df = split_lines(
        make_df(spark, "hit_messages", messages(*[text for text, _ in cases]))
    )
    assert_rows_equal(split_df.select("line", "reason"), cases)


def test_field_values_are_preserved_verbatim(spark):
    edge_case_line = line(
        MIDNIGHT_MS,
        url="",
        urlname=' "Café"\t\n',
        uvid=".*",
        ssid="",
        sscount="NaN",
        cip="|extra",
    )
    hits_df = parse_hits(make_df(spark, "hit_messages", messages(edge_case_line)))
    assert_rows_equal(
        hits_df.select(*CELLS), [("", ' "Café"\t\n', ".*", "", "NaN", MIDNIGHT_MS, "")]
    )


def test_deduplicates_by_message_id_not_line_content(spark):
    messages_df = make_df(
        spark,
        "hit_messages",
        [make_message(n, line(MIDNIGHT_MS)) for n in (1, 1, 2)]
        + [make_message(3, "?")] * 2,
    )
    assert_rows_equal(
        parse_hits(messages_df).select("msg_id", "uvid", "ssid"),
        [(n, make_visitor_id(1), session(1)) for n in (1, 2)],
    )
    assert_rows_equal(
        get_malformed_lines(messages_df).select("msg_id", "line"), [(3, "?")]
    )


def test_repairs_only_unambiguous_errors(spark):
    valid_line = line(MIDNIGHT_MS)
    line_with_title = valid_line.replace("|x|x|x|", "|Tea|UTF-8|800x600|", 1)
    repairable_cases = [
        (line(MIDNIGHT_MS // 1000), "time_in_seconds", valid_line),
        (line(MIDNIGHT_MS * 1000 + 999), "time_in_microseconds", valid_line),
        (line(f" {MIDNIGHT_MS} _more"), "padded_time", line(f"{MIDNIGHT_MS}_more")),
        (
            line(MIDNIGHT_MS, cip="||"),
            "missing_address",
            line(MIDNIGHT_MS, cip="unknown"),
        ),
        (
            line_with_title.replace("Tea", "Tea | Shop"),
            "separator_in_title",
            line_with_title.replace("Tea", "Tea / Shop"),
        ),
    ]
    unrepairable_lines = [
        None,
        "",
        valid_line[:40],
        line("NaN"),
        line(MIDNIGHT_MS // 1000, cip=""),
    ]
    # Insert an extra separator in the URL, in the page name, or after the title.
    replacements = [
        ("ple/", "ple/?f=red|blue"),
        ("ple/", "ple/?to=|/b"),
        ("|/a|", "|/a|b|"),
        ("|x|", "|x|y|"),
    ]
    unrepairable_lines += [
        line_with_title.replace(*replacement, 1) for replacement in replacements
    ]
    messages_df = make_df(
        spark,
        "hit_messages",
        messages(
            *[text for text, *_ in repairable_cases], *unrepairable_lines, valid_line
        ),
    )
    assert_rows_equal(
        repair_lines(get_malformed_lines(messages_df)).select("repair", "line"),
        [row[1:] for row in repairable_cases],
    )


def _reference_parse(text):
    fields = text.rstrip("|").split("|")
    session_parts = fields[14].rstrip("_").split("_") if len(fields) >= 16 else []
    if (
        len(session_parts) >= 3
        and len(session_parts[2]) == 13
        and session_parts[2].isascii()
        and session_parts[2].isdigit()
    ):
        return (
            fields[0],
            fields[1],
            fields[13],
            session_parts[0],
            session_parts[1],
            int(session_parts[2]),
            fields[15],
        )
    return None


def test_matches_reference_parser_on_fuzzed_lines(spark):
    rng, lines = random.Random(7), []
    for _ in range(3000):
        chars = list(line(MIDNIGHT_MS, url="u", uvid="v", ssid="s", cip="c"))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "|", "_", "\n", "7", "é", "||"]
            )
        lines.append("".join(chars))
    expected = [
        (msg_id, *fields)
        for msg_id, text in enumerate(lines, 1)
        if (fields := _reference_parse(text))
    ]
    assert 500 < len(expected) < 2500
    assert_rows_equal(
        parse_hits(make_df(spark, "hit_messages", messages(*lines))).select(
            "msg_id", *CELLS
        ),
        expected,
    )


def test_kafka_message_ids_are_unique_and_ordered_within_partition(spark):
    records_df = spark.createDataFrame(
        [(0, 7, b"a"), (1, 7, b"b\xff"), (0, 8, None)],
        "partition int, offset bigint, value binary",
    ).selectExpr("*", "timestamp_millis(1) AS timestamp")
    rows = parse_kafka_records(records_df).orderBy("msg_id").collect()
    assert [row.line for row in rows] == ["a", "b�", None]
    assert len({row.msg_id for row in rows}) == 3
