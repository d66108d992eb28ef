"""Write web pages as WARC archives, and read archives while skipping corrupt data.

Archives are written through Spark, so they can be stored on any file system it supports, and its commit
protocol prevents retried tasks from leaving partial or duplicate files. They are also read through Spark,
except that files too large to load as a single value are streamed within their tasks.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlab.llm.arrays import split_text_batches
from meterlab.llm.corpus import text_or_empty
from meterlab.llm.joins import join_skewed_groups
from meterlab.llm.warc_format import (
    Gap,
    compress_gzip_member,
    serialize_record,
    recover_records,
    format_sha1_digest,
)
from meterlab.storage.files import list_folder, rename
from meterlab.storage.scratch import discarding_intermediates, materialize

PAGE_ID_FIELD = "Page-ID"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_CHUNK_BYTES = 1 << 20
_ENTRIES_PER_BATCH = 256
_ENTRY_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, fields map<string, string>, "
    "payload binary, gap_bytes long, gap_reason string"
)


class Archives(NamedTuple):
    """Result of ``read_warc``: one row per valid record or gap. Materialize ``entries`` to read the files only once."""

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """Valid records: ``file``, ``offset``, ``record_type``, ``record_id``, ``url``, header ``fields`` and ``payload``."""
        return self.entries.where(F.isnull("gap_reason")).drop(
            "gap_bytes", "gap_reason"
        )

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log of unreadable byte ranges: ``file``, ``offset``, ``gap_bytes`` and ``gap_reason``."""
        return self.entries.where(F.isnotnull("gap_reason")).select(
            "file", "offset", "gap_bytes", "gap_reason"
        )


@discarding_intermediates()
def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime | None = None,
    file_megabytes: int = 64,
    compression_level: int = 1,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``*.warc.gz`` files in the new directory ``path``.

    Pages with identical HTML of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    is stored as a response record, and the others as revisit records that refer to it. Each record is a
    separate gzip member, and each file holds at most roughly ``file_megabytes`` of HTML.

    Null HTML is treated as empty, and long HTML is not truncated. A null URL becomes ``about:blank``, and
    invalid URI characters are percent-encoded. A null id sorts lowest. Duplicate rows each get a record with
    the same type and id. Other columns are ignored, and empty input produces a directory with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    html = text_or_empty("html").cast("binary")
    page = F.struct(
        F.col("page_id").cast("long").alias("id"),
        F.col("url").cast("string").alias("url"),
    )
    pages = pages.select(
        page.alias("page"),
        html.alias("html"),
        F.length(html).alias("size"),
        F.sha1(html).alias("digest"),
    )
    large_pages = pages.where(F.col("size") >= min_revisit_bytes)
    digest_groups = large_pages.groupBy("digest").agg(
        F.max("page").alias("response"), F.count("*").alias("copies")
    )
    is_revisit = F.isnotnull("response") & ~F.col("response.id").eqNullSafe(
        F.col("page.id")
    )
    records = join_skewed_groups(
        pages,
        materialize(digest_groups.where("copies > 1")),
        "digest",
        "copies",
        "left",
    ).withColumns(
        {
            "response": F.when(is_revisit, F.col("response")),
            "html": F.when(is_revisit, F.lit(b"")).otherwise(F.col("html")),
        }
    )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _CHUNK_BYTES, "html"):
            chunk = b"".join(
                compress_gzip_member(
                    _serialize_page_record(row, date), compression_level
                )
                for row in batch.to_pylist()
            )
            if not chunk.endswith(b"\0"):
                chunk += compress_gzip_member(b"", compression_level)
            yield pa.record_batch({"chunk": pa.array([chunk[:-1]], pa.binary())})

    # Spark's text writer passes bytes through but appends a line separator to each row. A gzip member under
    # 16 MB ends with a zero byte, so each chunk drops that byte and the separator restores it.
    chunks = records.mapInArrow(compress_batches, "chunk binary").select(
        F.col("chunk").cast("string")
    )
    chunks.write.option("maxRecordsPerFile", file_megabytes).text(
        path, compression="none", lineSep="\0"
    )
    spark = pages.sparkSession
    for name in list_folder(spark, path):
        if name.endswith(".txt"):
            rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_warc(
    spark: SparkSession,
    path: str,
    max_member_bytes: int = 1 << 28,
    max_whole_bytes: int = 1 << 27,
) -> Archives:
    """Read gzipped or uncompressed ``*.warc*`` files under ``path``, recovering records that follow corrupt data.

    Each record's gzip member, version line, header, length and block digest are validated. Invalid bytes are
    logged as a single gap up to the next valid record, as is any member or record larger than
    ``max_member_bytes``. Empty files produce no rows.

    Each task loads files of up to ``max_whole_bytes`` into memory one at a time. Larger files produce the same
    rows but are streamed member by member, which requires a file system that PyArrow supports (local, HDFS,
    S3, GCS or Azure).
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def iter_entries(file: str, stream: BinaryIO) -> Iterator[dict]:
        for item in recover_records(stream, max_member_bytes):
            if isinstance(item, Gap):
                yield {
                    "file": file,
                    "offset": item.offset,
                    "gap_bytes": item.length,
                    "gap_reason": item.reason,
                }
            else:
                yield {
                    "file": file,
                    "offset": item.offset,
                    "record_type": item.fields["warc-type"],
                    "record_id": item.fields["warc-record-id"],
                    "url": item.fields.get("warc-target-uri"),
                    "fields": item.fields,
                    "payload": item.payload,
                }

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                with (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else _open_stream(file)
                ) as stream:
                    for rows in _batch_entries(iter_entries(file, stream)):
                        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc*", recursiveFileLookup=True
    )
    is_large = F.col("length") > max_whole_bytes
    sources = files.where(~is_large).select("path", "content")
    large_paths = files.where(is_large).select("path")
    if num_large_files := large_paths.count():
        sources = sources.unionByName(
            large_paths.repartition(num_large_files), allowMissingColumns=True
        )
    return Archives(sources.mapInArrow(read_files, _ENTRY_SCHEMA))


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Build an inventory with one row per record written by ``write_warc``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Size
    and SHA-1 are computed from the payload as read. A revisit inherits them from its response record, whose
    page id is ``refers_to``; if that record is missing, all three are null.
    """
    fields = F.col("fields")
    record_stats = materialize(
        records.select(
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            F.coalesce(fields["warc-refers-to"], "record_id").alias("response_id"),
        )
    )
    responses = record_stats.where(F.col("record_type") == "response")
    revisits = record_stats.where(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "response_id"
    )
    originals = responses.select(
        "response_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisit_targets = materialize(
        revisits.groupBy("response_id")
        .count()
        .join(originals, "response_id")
        .distinct()
    )
    resolved = join_skewed_groups(
        revisits, revisit_targets, "response_id", "count", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop(
        "response_id", "count"
    )


def _open_stream(file: str) -> pa.NativeFile:
    """Open a file listed by Spark as a raw byte stream. ``file`` is a Hadoop URI without percent-encoding."""
    file_system, path = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", file), "/:@")
    )
    return file_system.open_input_stream(path, compression=None)


def _batch_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Yield batches of entries, flushing when the row count or total payload size reaches its limit."""
    rows, payload_bytes = [], 0
    for entry in entries:
        rows.append(entry)
        payload_bytes += len(entry.get("payload", b""))
        if len(rows) == _ENTRIES_PER_BATCH or payload_bytes >= _CHUNK_BYTES:
            yield rows
            rows, payload_bytes = [], 0
    if rows:
        yield rows


def _serialize_page_record(row: dict, date: str) -> bytes:
    def make_record_id(page: dict) -> str:
        name = f"{page['id']}/{row['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def make_target_uri(page: dict) -> str:
        return quote(page["url"] or "about:blank", _URI_PUNCTUATION)

    page, response = row["page"], row["response"]
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": make_target_uri(page),
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(row["digest"])),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields[PAGE_ID_FIELD] = page["id"]
    if response:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(response),
            "WARC-Refers-To-Target-URI": make_target_uri(response),
            "WARC-Refers-To-Date": date,
        }
    return serialize_record(fields, _HTTP_HEADER % row["size"] + row["html"])
