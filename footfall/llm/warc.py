"""Read and write WARC archives as a chunk table with one row per ``record_id`` and ``chunk_no``.

``build_page_records`` and ``read_archives`` produce this table and ``write_archives`` consumes it. Chunking keeps
row size bounded for payloads of any size. Tasks stream the files through PyArrow filesystems.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    substring,
    when,
)

from footfall.folders import Folder
from footfall.llm.batches import BATCH_BYTES, Columns, map_arrow_batches
from footfall.llm.columns import id_sort_key, sanitize_text
from footfall.llm.warc_format import Chunk, read_records, write_records
from footfall.operators.joins import skew_aware_join, measure_size
from footfall.workspace import materialize_to_parquet

CHUNK_BYTES = 1 << 20

_CHUNK_FIELDS = "record_id string, chunk_no int, headers string, http_head binary, payload_bytes bigint, data binary"
_READ_FIELDS = f"{_CHUNK_FIELDS}, bytes_so_far bigint, digest_so_far string, archive string, record_no bigint"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_ROW_OVERHEAD_BYTES = 500


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    date: datetime | None = None,
) -> DataFrame:
    """Build a chunk table with one record per row of ``pages(page_id, url, html)``, dated ``date`` (default: now).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    ``response`` record, and the others become ``revisit`` records that reference it and have no payload.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Line breaks in URLs are
    percent-encoded. Null ids sort last. Rows that tie for the smallest id, such as duplicate rows, all become
    responses. Empty input returns no rows, and other columns are ignored.
    """
    payloads = pages.select(
        col("page_id").cast("string").alias("page_id"),
        id_sort_key("page_id").alias("id_rank"),
        coalesce(nullif(sanitize_text("url"), lit("")), lit("about:blank")).alias(
            "url"
        ),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumns(
        {"digest": sha2("payload", 256), "size": length("payload").cast("bigint")}
    )
    originals = (
        payloads.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id_rank").alias("original"), F.max("id_rank").alias("last"))
        .where(col("original") < col("last"))
        .drop("last")
    )
    payloads = skew_aware_join(
        payloads,
        measure_size(materialize_to_parquet(originals, "original-pages")),
        ["digest"],
        spread_by=["id_rank"],
    )

    is_revisit = col("id_rank") > col("original")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": lit(
            f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": replace(
            replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    records = payloads.select(
        _record_id("id_rank").alias("record_id"),
        concat_ws(
            "\r\n",
            *[concat(lit(f"{name}: "), value) for name, value in headers.items()],
        ).alias("headers"),
        concat(lit(_HTTP_HEAD), col("size").cast("string"), lit("\r\n\r\n"))
        .cast("binary")
        .alias("http_head"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    chunk_starts = sequence(
        lit(1), greatest(length("payload"), lit(1)), lit(chunk_bytes)
    )
    return records.select(
        "*", posexplode(chunk_starts).alias("chunk_no", "start")
    ).select(
        "record_id",
        "chunk_no",
        *[
            when(col("chunk_no") == 0, col(name)).alias(name)
            for name in ("headers", "http_head")
        ],
        length("payload").cast("bigint").alias("payload_bytes"),
        substring("payload", col("start"), lit(chunk_bytes)).alias("data"),
    )


def write_archives(chunks: DataFrame, output_dir: str) -> int:
    """Write a chunk table as one ``.warc.gz`` file per partition and return the record count.

    ``output_dir`` must not already contain archives, and a record's chunks must be consecutive within a partition.
    Each file is written to a temporary path and renamed when complete. A retried task overwrites the file from its
    earlier attempt, so no records are lost or duplicated.
    """
    target = Folder(chunks.sparkSession, output_dir)
    if target.count("*.warc.gz"):
        raise FileExistsError(f"{output_dir} already holds archives")
    target.create()
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = FileSystem.from_uri(uri)
        rows = (
            Chunk(*row) for batch in batches for row in zip(*batch.to_pydict().values())
        )
        temp_path = f"{path}/_unfinished-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            record_count = write_records(rows, stream)
        if record_count:
            fs.move(
                temp_path,
                f"{path}/archive-{TaskContext.get().partitionId():06d}.warc.gz",
            )
        else:
            fs.delete_file(temp_path)
        yield [[record_count]]

    return (
        map_arrow_batches(
            chunks.select(*Chunk._fields), "records bigint", write_partition
        )
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files at ``path`` into a chunk table.

    Each row also includes its source ``archive``, the ``record_no`` within it, and the payload's cumulative
    ``bytes_so_far`` and ``digest_so_far`` (SHA-256). A record's last chunk has ``bytes_so_far`` equal to
    ``payload_bytes``. A corrupt archive fails the job with an error naming the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for archive in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            for chunk, *metadata in _read_archive(archive, chunk_bytes):
                rows.append((*chunk, *metadata))
                buffered_bytes += (
                    len(chunk.data)
                    + len(chunk.headers or "")
                    + len(chunk.http_head or b"")
                    + _ROW_OVERHEAD_BYTES
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return map_arrow_batches(
        archive_files.select("_metadata.file_path"), _READ_FIELDS, read_partition
    )


def header_value(name: str) -> Column:
    """Extract a header's value from a chunk table's ``headers`` column, or null if it is missing or empty."""
    value = regexp_extract("headers", rf"(?i)(?:^|\n)\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record from ``read_archives``, with the size and digest of the payload as read.

    A revisit inherits the size and digest of the response it references, whose page id is ``refers_to``; these are
    null if that record is missing. ``is_intact`` indicates whether the computed digest matches the declared one,
    and is null if the record declares no hex-encoded SHA-256, as in crawls that use SHA-1.
    """
    is_last_chunk = col("bytes_so_far") == col("payload_bytes")
    record_columns = {
        "record_id": col("record_id"),
        "page_id": header_value("WARC-Page-ID").try_cast("bigint"),
        "record_type": header_value("WARC-Type"),
        "url": header_value("WARC-Target-URI"),
        "declared": header_value("WARC-Payload-Digest"),
        "original": header_value("WARC-Refers-To"),
        "bytes": when(is_last_chunk, col("bytes_so_far")),
        "digest": when(is_last_chunk, col("digest_so_far")),
    }
    records = materialize_to_parquet(
        chunks.where((col("chunk_no") == 0) | is_last_chunk)
        .select(
            "archive",
            "record_no",
            *[value.alias(name) for name, value in record_columns.items()],
        )
        .groupBy("archive", "record_no")
        .agg(*[F.max(name).alias(name) for name in record_columns]),
        "archived-records",
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("bytes", "digest")
    non_revisits = records.where(~is_revisit)
    originals = (
        non_revisits.select(
            col("record_id").alias("original"),
            col("page_id").alias("refers_to"),
            "bytes",
            "digest",
        )
        .join(revisits.select("original").distinct(), "original", "left_semi")
        .dropDuplicates(["original"])
    )
    resolved_revisits = skew_aware_join(
        revisits, originals, ["original"], spread_by=["archive", "record_no"]
    )
    declared_digest = nullif(
        regexp_extract(lower("declared"), r"^sha-?256:([0-9a-f]{64})\s*$", 1), lit("")
    )
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        col("bytes").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
        (declared_digest == col("digest")).alias("is_intact"),
    )


def _record_id(id_col: str) -> Column:
    """Derive a UUID from the page id and payload digest, so a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(" ", col(id_col).cast("string"), "digest"))
    return regexp_replace(
        md5_hex, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _read_archive(archive: str, chunk_bytes: int) -> Iterator[tuple]:
    fs, path = FileSystem.from_uri(archive)
    with fs.open_input_stream(path, compression=None) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        record_no = -1
        try:
            for chunk, size, digest in read_records(stream, chunk_bytes):
                record_no += chunk.chunk_no == 0
                yield chunk, size, digest, archive, record_no
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{archive} is damaged: {error}") from error
