"""Write pages to WARC archives and read them back, skipping corrupt records.

Tasks open files directly through PyArrow, so a folder can be on any filesystem PyArrow supports: a
shared mount, HDFS, S3, GCS or Azure, addressed by its Spark URI scheme. Other schemes are rejected.
"""

from __future__ import annotations

import io
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import SplitResult, quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lead,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groundtime.functions.values import named
from groundtime.llm.frames import materialise, text_or_empty
from groundtime.llm.warc_records import (
    MAX_RECORD_BYTES,
    Gap,
    find_split_offset,
    compute_payload_digest,
    serialise_record,
    recover_records,
)
from groundtime.operators.lookup import LookupTable
from groundtime.session import get_shuffle_partitions
from groundtime.sources.files import exists, list_names, require_path, qualify_path

MANIFEST = "_manifest"
PAGE_ID_HEADER = "Page-ID"

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"} | {
    scheme: scheme for scheme in "file hdfs viewfs s3 gs abfs abfss".split()
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 1 << 22
_CONTENT_SCHEMA = (
    "path string, offset long, record_type string, headers map<string, string>, payload binary, "
    "payload_digest string, gap_bytes long, reason string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    file_bytes: int = 10**9,
    captured: datetime | None = None,
) -> DataFrame:
    """Write one record per row into a new folder, and return each file's ``name``, ``n_records`` and ``n_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response and its duplicates as revisits that refer to it. Files roll over at ``file_bytes``. Each
    task attempt writes its own files and the manifest lists only those from committed attempts, so
    losing an executor neither drops nor duplicates records.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``; payloads may be of any
    length. Null ids sort first. Rows that tie for the largest id are all written as responses. Other
    columns are ignored, and empty input produces no archive files.
    """
    spark = pages.sparkSession
    folder = _resolve_and_validate_uri(spark, folder)
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    pages_df = pages.select(
        named(id_col).alias("id"),
        coalesce(named(url_col), lit("about:blank")).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    payload_hash = unhex(sha2("payload", 256))
    duplicates = pages_df.where(length("payload") >= min_revisit_bytes).groupBy(
        payload_hash.alias("content")
    )
    duplicates = duplicates.agg(
        count("*").alias("n"), F.max(struct("id", "url")).alias("original")
    ).where("n > 1")
    pages_df = LookupTable.of(duplicates, "content").attach(
        pages_df, payload_hash, {"original": "original"}, ["id"]
    )
    pages_df = pages_df.withColumn(
        "original", when(~col("id").eqNullSafe(col("original.id")), col("original"))
    )

    date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_files,
        folder=folder,
        date=date,
        gzip_level=gzip_level,
        file_bytes=file_bytes,
    )
    manifest_df = pages_df.mapInArrow(
        write_partition, "name string, n_records long, n_bytes long"
    )
    manifest_df.write.parquet(f"{folder}/{MANIFEST}/files")
    return spark.read.schema(manifest_df.schema).parquet(f"{folder}/{MANIFEST}/files")


@dataclass(frozen=True)
class ArchiveReadResult:
    """The result of reading archives. ``content`` has one row per valid record or corrupt byte range (gap)."""

    content: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        max_record_bytes: int = MAX_RECORD_BYTES,
        section_bytes: int = 1 << 30,
    ) -> ArchiveReadResult:
        """Read the files in a folder's manifest or, without one, all ``.warc`` and ``.warc.gz`` files recursively.

        Each task streams one file, or about ``section_bytes`` of a larger one, which needs an extra pass to
        find split offsets. Gzip members are never split. Only records affected by corruption are lost;
        empty files and folders produce no rows.
        """
        if section_bytes < 1:
            raise ValueError("section_bytes must be positive")
        folder = _resolve_and_validate_uri(spark, folder)
        if exists(spark, f"{require_path(spark, folder)}/{MANIFEST}"):
            manifest_df = spark.read.schema("name string, n_bytes long").parquet(
                f"{folder}/{MANIFEST}/files"
            )
            files_df = manifest_df.select(
                concat(lit(f"{folder}/"), "name").alias("path"), "n_bytes"
            )
        else:
            options = {
                "recursiveFileLookup": "true",
                "pathGlobFilter": "*.{warc,warc.gz}",
            }
            files_df = spark.read.load(folder, "binaryFile", **options).selectExpr(
                "path", "length AS n_bytes"
            )
        schema = StructType.fromDDL(_CONTENT_SCHEMA)
        read_partition = partial(
            _read_files,
            schema=to_arrow_schema(schema),
            max_record_bytes=max_record_bytes,
        )
        return cls(
            _repartition_ranges(
                _split_into_sections(files_df, section_bytes, max_record_bytes),
                section_bytes,
            ).mapInArrow(read_partition, schema)
        )

    def without_payloads(self) -> ArchiveReadResult:
        """Eagerly materialise the result in one read, replacing ``payload`` with its size, ``payload_bytes``."""
        sized_df = self.content.withColumn(
            "payload_bytes", length("payload").cast("long")
        )
        return ArchiveReadResult(materialise(sized_df.drop("payload")))

    @property
    def records(self) -> DataFrame:
        """The valid records. A revisit has an empty payload and the digest of the original payload."""
        return self.content.where("reason is null").drop("gap_bytes", "reason")

    @property
    def gaps(self) -> DataFrame:
        """The quarantined byte ranges, each with its first validation failure."""
        return self.content.where("reason is not null").select(
            "path", "offset", "gap_bytes", "reason"
        )


def _resolve_and_validate_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a schemeless path against Spark's default filesystem, and fail fast on an unsupported scheme."""
    if not urlsplit(folder).scheme and not (
        qualified_uri := qualify_path(spark, folder)
    ).startswith("file:"):
        folder = qualified_uri
    _to_arrow_uri(folder)
    return folder


def _to_arrow_uri(location: str) -> SplitResult:
    parts = urlsplit(location)
    if parts.scheme and parts.scheme not in _SCHEMES:
        raise ValueError(
            f"Tasks can't open {location}; archives must be on one of {', '.join(_SCHEMES)}"
        )
    return parts._replace(scheme=_SCHEMES.get(parts.scheme, ""))


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    parts = _to_arrow_uri(location)
    if parts.scheme in ("", "file"):
        return LocalFileSystem(), unquote(parts.path) if parts.scheme else location
    return FileSystem.from_uri(parts.geturl())


def _open(location: str) -> BinaryIO:
    fs, path = _resolve_filesystem(location)
    return io.BufferedReader(fs.open_input_file(path), _BATCH_BYTES)


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    date: str,
    gzip_level: int | None,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch[i : i + 256].to_pylist()
    )
    records = (
        serialise_record(*_build_page_record(date, **page), gzip_level)
        for page in pages
    )
    for first_record in records:
        name = f"part-{uuid.uuid4().hex}.warc" + ("" if gzip_level is None else ".gz")
        with fs.open_output_stream(
            f"{path}/{name}.open", compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            n_records, n_bytes = 1, file.write(first_record)
            while n_bytes < file_bytes and (record := next(records, None)):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(record)
        fs.move(f"{path}/{name}.open", f"{path}/{name}")
        yield pa.record_batch(
            {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _build_page_record(
    date: str, id: object, url: str, payload: bytes, original: dict | None
) -> tuple[dict, bytes]:
    """Return the headers and content block of a page's response record, or of a revisit if ``original`` is set."""
    digest = compute_payload_digest(payload)

    def make_record_id(page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}/{page_id}').urn}>"

    def escape_header(value: object) -> str | None:
        return (
            None
            if value is None
            else _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), str(value))
        )

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(id),
        "WARC-Date": date,
        "WARC-Target-URI": escape_header(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_HEADER: escape_header(id),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return headers, http_headers + payload
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original["id"]),
        "WARC-Refers-To-Target-URI": escape_header(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return headers | revisit_headers, http_headers


def _repartition_ranges(ranges_df: DataFrame, task_bytes: int) -> DataFrame:
    """Repartition byte ranges across all cores, adding partitions if they would average over ``task_bytes``."""
    n_ranges, n_bytes = ranges_df.selectExpr(
        "count(*)", "zeroifnull(sum(stop - start))"
    ).first()
    n_tasks = max(
        get_shuffle_partitions(ranges_df.sparkSession), -(-n_bytes // task_bytes)
    )
    return ranges_df.repartition(min(n_tasks, n_ranges) or 1)


def _split_into_sections(
    files_df: DataFrame, section_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Split each file into ``start`` to ``stop`` sections at the ends of valid records. Gaps are never split."""

    def find_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, stop in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with _open(path) as file:
                if split_offset := find_split_offset(
                    file, start, stop, max_record_bytes
                ):
                    yield pa.record_batch(
                        {"path": [path], "start": [start], "cut": [split_offset]}
                    )

    unsplit_df = files_df.selectExpr(
        "path", "0L AS start", "n_bytes AS stop", "true AS is_last"
    )
    large_files_df = files_df.where(col("n_bytes") > section_bytes)
    if large_files_df.isEmpty():
        return unsplit_df
    step = lit(section_bytes).cast("long")
    ranges_df = large_files_df.select(
        "path",
        explode(sequence(lit(0), col("n_bytes") - step - 1, step)).alias("start"),
    )
    ranges_df = _repartition_ranges(
        ranges_df.withColumn("stop", col("start") + step), section_bytes
    )
    splits_df = ranges_df.mapInArrow(find_splits, "path string, start long, cut long")

    # A scan starting inside a nested WARC finds inner records. The running max picks the outer record's end instead.
    file_window = Window.partitionBy("path").orderBy("start")
    splits_df = splits_df.select("path", F.max("cut").over(file_window).alias("start"))
    boundaries_df = splits_df.union(
        unsplit_df.select("path", explode(array("start", "stop")))
    ).distinct()
    lead_cols = {
        "stop": lead("start").over(file_window),
        "is_last": lead("start", 2).over(file_window).isNull(),
    }
    return materialise(boundaries_df.withColumns(lead_cols).where("stop is not null"))


def _read_files(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for location, start, stop, is_last in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with _open(location) as file:
            # Read the last section to EOF: corruption may have changed the file size since the manifest was written.
            for entry in recover_records(
                file, max_record_bytes, start, None if is_last else stop
            ):
                if isinstance(entry, Gap):
                    logging.getLogger(__name__).warning(
                        "Quarantined %s in %s", entry, location
                    )
                    fields = {"gap_bytes": entry.length, "reason": entry.reason}
                else:
                    fields = _extract_record_fields(entry.headers, entry.payload)
                rows.append({"path": location, "offset": entry.offset, **fields})
                n_bytes += 1024 + len(fields.get("payload", b""))
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_record_fields(headers: dict[str, str], payload: bytes) -> dict:
    declared_digest = headers.get("warc-payload-digest", "").partition(":")[2] or None
    digest = (
        declared_digest
        if headers["warc-type"] == "revisit"
        else compute_payload_digest(payload)
    )
    return {
        "record_type": headers["warc-type"],
        "headers": headers,
        "payload": payload,
        "payload_digest": digest,
    }
