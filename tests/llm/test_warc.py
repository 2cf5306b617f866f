import gzip
import hashlib
import io
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from footfall.llm import queries, warc
from footfall.llm.warc_format import Chunk, read_records, write_records
from tests.compare import assert_rows_equal
from tests.llm.samples import assert_matches_sql, generate_text, table


def make_pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def warc_round_trip(spark, pages, archive_dir):
    warc.write_archives(
        warc.build_page_records(pages, chunk_bytes=70_000), str(archive_dir)
    )
    return warc.build_page_index(
        warc.read_archives(spark, str(archive_dir), chunk_bytes=50_000)
    )


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.archived_pages(spark, small_dir), queries.ARCHIVED_PAGES_SQL, small_dir
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, as_if_huge, tmp_path
):
    texts = ["x" * 99, "x" * 99, "y" * 100, *["é" * 50] * 200]
    index = warc_round_trip(
        spark,
        make_pages(spark, [(n, "u", text) for n, text in enumerate(texts)]),
        tmp_path,
    )
    types_and_refs = [("response", None)] * 4 + [("revisit", 3)] * 199
    expected = [
        (n, len(text.encode()), sha256_hex(text), *types_and_refs[n], True)
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(index.drop("url"), expected)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        archive_bytes.count(texts[3].encode()) == 1
        and archive_bytes.count(b"WARC/1.1\r\n") == 203
    )
    with pytest.raises(FileExistsError):
        warc_round_trip(spark, make_pages(spark, []), tmp_path)


def test_large_payload_is_read_in_chunks_that_can_be_rewritten(spark, tmp_path):
    html = generate_text(1, 3000)
    first_dir = str(tmp_path / "with blank")
    second_dir = str(tmp_path / "second")
    warc.write_archives(
        warc.build_page_records(make_pages(spark, [(1, "u", html)]), chunk_bytes=777),
        first_dir,
    )
    assert (
        warc.write_archives(
            warc.read_archives(spark, first_dir, chunk_bytes=500), second_dir
        )
        == 1
    )
    chunks = (
        warc.read_archives(spark, second_dir, chunk_bytes=1000)
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(chunk.data for chunk in chunks) == html.encode() and {
        len(c.data) for c in chunks[:-1]
    } == {1000}
    assert all(
        c.digest_so_far == hashlib.sha256(html.encode()[: c.bytes_so_far]).hexdigest()
        for c in chunks
    )


def test_peak_memory_is_bounded_for_large_records():
    chunk_size = 1 << 16
    num_chunks = 1000
    archive = io.BytesIO()
    tracemalloc.start()
    chunks = (
        Chunk(
            "<id>",
            n,
            "WARC-Type: resource",
            b"",
            chunk_size * num_chunks,
            bytes(chunk_size),
        )
        for n in range(num_chunks)
    )
    write_records(chunks, archive)
    chunks_read = sum(
        1
        for _ in read_records(
            gzip.GzipFile(fileobj=io.BytesIO(archive.getvalue())), chunk_size
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chunks_read == num_chunks and peak_bytes < chunk_size * num_chunks / 20


def test_third_party_and_corrupt_archives(spark, tmp_path):
    # Synthetic record, intentionally truncated later in the test.
    header = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:x>\r\ncontent-length: 6\r\n\r\n"
    record = header + b"a\r\n\r\nb" + b"\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    chunks = warc.read_archives(spark, str(tmp_path))
    expected = [(record_no, "warcinfo", b"a\r\n\r\nb") for record_no in (0, 1)]
    assert_rows_equal(
        chunks.select("record_no", warc.header_value("WARC-Type"), "data"), expected
    )
    (tmp_path / "short.warc").write_bytes(record[:-7])
    with pytest.raises(Exception, match="short.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="not whole and in order"):
        write_records(
            [
                Chunk("<id>", 0, "A: b", b"", 4, b"ab"),
                Chunk("<id>", 2, None, None, 4, b"cd"),
            ],
            io.BytesIO(),
        )


def test_integrity_check_requires_declared_sha256_digest(spark, tmp_path):
    # Synthetic records; the second has an intentionally incorrect digest.
    declared_digests = [
        f"SHA-256:{sha256_hex('a').upper()}",
        f"sha256:{sha256_hex('b')}",
        "sha1:" + "A" * 32,
    ]
    headers = [
        f"WARC-Record-ID: <{n}>\nWARC-Page-ID: {n}\nWARC-Payload-Digest: {digest}"
        for n, digest in enumerate(declared_digests)
    ]
    (tmp_path / "crawl.warc").write_text(
        "".join(f"WARC/1.0\n{header}\nContent-Length: 1\n\na\n\n" for header in headers)
    )
    index = warc.build_page_index(warc.read_archives(spark, str(tmp_path)))
    assert_rows_equal(
        index.select("page_id", "is_intact"), [(0, True), (1, False), (2, None)]
    )


def test_edge_cases(spark, tmp_path):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, None),
        (2, "u\r\nX: y", warc_like_text),
        *[(3, "", long_text)] * 2,
        (None, "u", long_text),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("digest", "payload", "original", "_salt")
    }
    index = warc_round_trip(
        spark,
        make_pages(spark, rows).withColumns(conflicting_columns),
        tmp_path / "odd",
    )
    long_response = (3, sha256_hex(long_text), "response", None, "about:blank")
    expected = [
        (1, sha256_hex(""), "response", None, "about:blank"),
        (2, sha256_hex(warc_like_text), "response", None, "u%0D%0AX: y"),
        long_response,
        long_response,
        (None, sha256_hex(long_text), "revisit", 3, "u"),
    ]
    assert_rows_equal(index.drop("payload_bytes", "is_intact"), expected)
    assert (
        warc_round_trip(spark, make_pages(spark, []), tmp_path / "empty").count() == 0
    )
