"""Round-trip and recovery tests for WARC archives. All pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import shutil
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from groundtime.llm import jobs, jobs_sql, warc
from groundtime.llm.warc import ArchiveReadResult, write_archives
from groundtime.llm.warc_records import Gap, Record, serialise_record, recover_records
from groundtime.operators import lookup
from groundtime.session import create_small_dataframe
from tests.helpers import assert_matches_sql, assert_rows, write_rows

PAGES_SCHEMA = "page_id long, url string, html string"
PAYLOADS = [
    b"first",
    b"looks like a start: WARC/1.1\r\n and \x1f\x8b\x08",
    b"",
    random.Random(0).randbytes(70_000),
    b"last",
]
parametrize_compression = pytest.mark.parametrize(
    "level", [6, None], ids=["gzip", "plain"]
)


def records(level):
    headers = (
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{n}>"}
        for n in range(len(PAYLOADS))
    )
    return [
        serialise_record(header, payload, level)
        for header, payload in zip(headers, PAYLOADS, strict=True)
    ]


def read(data):
    recovered = list(recover_records(io.BufferedReader(io.BytesIO(data))))
    payloads = [item.payload for item in recovered if isinstance(item, Record)]
    return payloads, [item for item in recovered if isinstance(item, Gap)]


@parametrize_compression
def test_corrupt_byte_never_affects_other_records_or_yields_wrong_payload(level):
    parts = records(level)
    for offset in range(len(parts[0]), len(parts[0]) + len(parts[1])):
        data = bytearray(b"".join(parts))
        data[offset] ^= 0x55
        payloads, gaps = read(data)
        # Some bytes, such as the gzip timestamp, are not covered by any integrity check.
        second_record_lost = (
            PAYLOADS[:1] + PAYLOADS[2:],
            [(len(parts[0]), len(parts[1]))],
        )
        assert (payloads, [gap[:2] for gap in gaps]) in [
            (PAYLOADS, []),
            second_record_lost,
        ]


@parametrize_compression
def test_record_truncated_at_any_offset_yields_exact_gap(level):
    first, second, *rest = records(level)
    for length in range(1, len(second)):
        payloads, gaps = read(b"".join([first, second[:length], *rest]))
        assert (payloads, [gap[:2] for gap in gaps]) == (
            PAYLOADS[:1] + PAYLOADS[2:],
            [(len(first), length)],
        )


@parametrize_compression
def test_quarantines_garbage_bytes_and_truncated_tail(level):
    parts = records(level)
    chunks = [b"junk", *parts[:2], bytes(65_536 + 65_533), *parts[2:4], parts[4][:-3]]
    offsets = [0, *accumulate(map(len, chunks))]
    payloads, gaps = read(b"".join(chunks))
    assert payloads == PAYLOADS[:4]
    assert [gap[:2] for gap in gaps] == [
        (offsets[i], len(chunks[i])) for i in (0, 3, 6)
    ]
    assert gaps[-1].reason == ("truncated gzip member" if level else "wrong length")


def test_reads_single_member_gzip_and_empty_file():
    assert read(gzip.compress(b"".join(records(None)))) == (PAYLOADS, [])
    assert gzip.decompress(b"".join(records(6))) == b"".join(records(None))
    assert read(b"") == ([], [])


def test_truncated_single_member_gzip_quarantines_only_tail():
    payloads = [random.Random(seed).randbytes(5000) for seed in range(100)]
    headers = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:test:0>"}
    compressed = gzip.compress(
        b"".join(serialise_record(headers, payload, None) for payload in payloads)
    )
    size = len(compressed) * 905 // 1000
    recovered, [gap] = read(compressed[:size])
    assert (
        recovered == payloads[:90]
        and gap.offset + gap.length == size
        and 0.88 < gap.offset / len(compressed) <= 0.9
    )


def test_translates_spark_uri_schemes_and_fails_fast_on_unsupported_ones(spark):
    assert (
        warc._to_arrow_uri("s3a://bucket/crawl/a.warc.gz").geturl()
        == "s3://bucket/crawl/a.warc.gz"
    )
    with pytest.raises(ValueError, match="can't open"):
        write_archives(
            create_small_dataframe(spark, [], PAGES_SCHEMA), "ftp://example.com/crawl"
        )
    with pytest.raises(ValueError, match="can't open"):
        ArchiveReadResult.read(spark, "ftp://example.com/crawl")


def test_round_trips_edge_case_rows_and_ignores_files_from_failed_attempts(
    spark, tmp_path
):
    long_html = "<p>Größe 😀\r\n\r\n" * 300_000
    output_dir = tmp_path / "with space"
    rows = [
        (1, "http://a/b c\r\nX: y", long_html),
        (2, "u", long_html),
        (None, "u", long_html),
        (3, None, None),
        (4, "u", ""),
        (5, "u", "tiny"),
    ]
    rows += [(6, "u", "tiny"), (7, "u", "repeated row"), (7, "u", "repeated row")]
    pages = (
        create_small_dataframe(spark, rows, PAGES_SCHEMA)
        .selectExpr("*", "1 AS payload")
        .coalesce(2)
    )
    files = write_archives(
        pages, str(output_dir), min_revisit_bytes=5, file_bytes=600
    ).collect()
    assert len(files) > 2 and sum(file.n_records for file in files) == len(rows)
    shutil.copy(output_dir / files[0].name, output_dir / "part-lost.warc.gz")

    archives = ArchiveReadResult.read(spark, str(output_dir))
    actual = archives.records.selectExpr(
        "bigint(headers['page-id'])", "record_type", "string(payload)"
    )
    expected = [
        (
            (page_id, "revisit", "")
            if page_id in (1, None)
            else (page_id, "response", html or "")
        )
        for page_id, _, html in rows
    ]
    assert_rows(actual, expected)
    with pytest.raises(FileExistsError):
        write_archives(pages, str(output_dir))


def test_recovers_records_from_third_party_archives(spark, tmp_path):
    parts = records(6)
    (tmp_path / "crawl 1%.warc.gz").write_bytes(parts[0] + parts[1][:-9] + parts[4])
    (tmp_path / "plain.warc").write_bytes(records(None)[0])
    (tmp_path / "notes.txt").write_text("no archive")
    archives = ArchiveReadResult.read(spark, str(tmp_path)).without_payloads()
    assert_rows(archives.records.select("payload_bytes"), [(5,), (5,), (4,)])
    assert_rows(
        archives.gaps.select("offset", "gap_bytes"),
        [(len(parts[0]), len(parts[1]) - 9)],
    )


def test_split_read_matches_sequential_read(spark, tmp_path):
    expected = []
    for name, level in [
        ("plain.warc", None),
        ("packed.warc.gz", 6),
        ("stored.warc.gz", 0),
    ]:
        small = [part for part in records(level) if len(part) < 1000]
        nested = serialise_record(
            {"WARC-Type": "resource", "WARC-Record-ID": "<urn:test:n>"},
            b"".join(small * 12),
            level,
        )
        data = b"".join(
            [
                b"junk",
                *small * 5,
                nested,
                small[1][:-7],
                *small,
                bytes(9000),
                *small * 6,
                small[0][:40],
            ]
        )
        (tmp_path / name).write_bytes(data)
        for item in recover_records(io.BufferedReader(io.BytesIO(data))):
            expected.append(
                (
                    name,
                    item.offset,
                    getattr(item, "payload", None),
                    getattr(item, "length", None),
                )
            )
    content = ArchiveReadResult.read(spark, str(tmp_path), section_bytes=4000).content
    assert_rows(
        content.selectExpr(
            "substring_index(path, '/', -1)", "offset", "payload", "gap_bytes"
        ),
        expected,
    )
    assert content.selectExpr("spark_partition_id()").distinct().count() > 3


def test_reads_to_eof_when_file_is_larger_than_manifest_size(spark, tmp_path):
    pages = create_small_dataframe(
        spark, [(1, "u", "one"), (2, "u", "two")], PAGES_SCHEMA
    ).coalesce(1)
    file = tmp_path / write_archives(pages, str(tmp_path)).first().name
    file.write_bytes(bytes(5000) + file.read_bytes())
    content = ArchiveReadResult.read(spark, str(tmp_path)).content
    assert_rows(
        content.selectExpr("string(payload)", "gap_bytes"),
        [(None, 5000), ("one", None), ("two", None)],
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes",
    [lookup.MAX_BROADCAST_BYTES, 0],
    ids=["broadcast", "shuffled"],
)
def test_archived_pages_matches_sql_with_many_duplicates(
    spark, tmp_path, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    bodies = [None, "", "<p>é", *["<p>copied"] * 9, *map(str, range(9))]
    write_rows(
        tmp_path / "pages.parquet",
        [{"page_id": 7 * n % 23, "html": html} for n, html in enumerate(bodies)],
        PAGES_SCHEMA,
    )
    assert_matches_sql(
        jobs.archived_pages(spark, str(tmp_path)),
        jobs_sql.ARCHIVED_PAGES,
        str(tmp_path),
    )


def test_archived_pages_matches_python_reference(spark, small_tables):
    pages = {
        row["page_id"]: row["html"].encode()
        for row in pq.read_table(f"{small_tables}/pages.parquet").to_pylist()
    }
    response_ids = {payload: page_id for page_id, payload in sorted(pages.items())}
    expected = []
    for page_id, payload in pages.items():
        type_and_ref = (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows(jobs.archived_pages(spark, small_tables), expected)


def test_archived_pages_raises_on_unreadable_page(
    spark, tiny_tables, tmp_path, monkeypatch
):
    def write_and_truncate(*args, **kwargs):
        files = write_archives(*args, **kwargs)
        archive = next(tmp_path.glob("*/*.warc.gz"))
        archive.write_bytes(archive.read_bytes()[:-5])
        return files

    monkeypatch.setattr(jobs, "write_archives", write_and_truncate)
    with pytest.raises(OSError, match="1 pages could not be read back"):
        jobs.archived_pages(spark, tiny_tables, output_dir=str(tmp_path))
    assert pq.read_table(tmp_path / "quarantine/archive_gaps")[
        "reason"
    ].to_pylist() == ["truncated gzip member"]


def test_empty_input_yields_no_records(spark, tmp_path):
    write_rows(tmp_path / "pages.parquet", [], PAGES_SCHEMA)
    assert jobs.archived_pages(spark, str(tmp_path)).count() == 0
