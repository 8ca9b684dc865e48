import gzip
import io
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.datasource import EqualTo, IsNotNull

from evenkeel.llm import jobs
from evenkeel.llm.statements import WARC_ROUND_TRIP_SQL
from evenkeel.llm.warc.pages import build_page_records, read_pages
from evenkeel.llm.warc.records import (
    format_record,
    gzip_member,
    iter_records,
    split_http_message,
)
from evenkeel.llm.warc.source import WarcReader, WarcWriter, read_warc, write_warc
from tests.llm.support import run_sql, table, with_conflicting_columns
from tests.support import assert_rows_equal, rows

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic records. The second content block is itself formatted as a WARC record.
BLOCKS = [
    random.Random(0).randbytes(300_000),
    format_record([("WARC-Type", "inner")], b"x"),
    b"",
    b"\r\n\r\n",
]
RECORDS = [
    format_record([("WARC-Type", f"type{i}")], block) for i, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members with sizes": b"".join(gzip_member(record, 1) for record in RECORDS),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def test_round_trip_job_matches_reference_sql(spark, medium_dir):
    result_df = jobs.warc_round_trip(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
        "bigint",
        "string",
    ]
    assert_rows_equal(result_df, run_sql(medium_dir, WARC_ROUND_TRIP_SQL))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(0, 1, 2, 3), (1, 3), (0, 2), ()])
def test_reads_selected_blocks_and_skips_others(layout, wanted):
    indexed_records = enumerate(iter_records(io.BytesIO(LAYOUTS[layout])))
    actual = [
        (headers["warc-type"], read_block() if i in wanted else None)
        for i, (headers, read_block) in indexed_records
    ]
    assert actual == [
        (f"type{i}", block if i in wanted else None) for i, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("reads", [False, True])
def test_truncated_archive_raises(layout, reads):
    with pytest.raises(ValueError):
        [
            reads and read_block()
            for _, read_block in iter_records(io.BytesIO(LAYOUTS[layout][:200_000]))
        ]


def test_members_with_sizes_are_valid_gzip():
    assert gzip.decompress(LAYOUTS["members with sizes"]) == LAYOUTS["plain"]


def test_parses_folded_and_repeated_headers_and_chunked_bodies():
    record = b"WARC/1.0\r\nnote: one\r\n\ttwo\r\nNote: three\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    assert [headers["note"] for headers, _ in iter_records(io.BytesIO(record))] == [
        "one two, three"
    ]
    message = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    assert split_http_message(message) == ("HTTP/1.1 200 OK", b"abc")


def test_reader_packs_files_into_partitions_and_skips_uncommitted_files(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc.gz": 40,
        "c.warc": 40,
        "d.warc": 30,
        "e.warc.open": 5,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader({"path": str(tmp_path), "partitionBytes": "100"})
    partition_files = [
        [path.rpartition("/")[2] for path in partition.paths]
        for partition in reader.partitions()
    ]
    assert partition_files == [["a.warc"], ["b.warc.gz", "c.warc"], ["d.warc"]]
    payload_filter = IsNotNull(("payload",))
    assert reader.pushFilters(
        [EqualTo(("record_type",), "response"), payload_filter]
    ) == [payload_filter]


def test_predicate_pushdown_skips_decoding_unmatched_payloads(spark, tmp_path):
    # Corrupt the first record's payload so that decoding it fails.
    corrupted = bytearray(LAYOUTS["members with sizes"])
    corrupted[100_000:200_000] = bytes(100_000)
    (tmp_path / "damaged.warc.gz").write_bytes(corrupted)
    assert rows(
        read_warc(spark, str(tmp_path), "record_type = 'type1'").select("payload")
    ) == [(BLOCKS[1],)]
    with pytest.raises(Exception, match="damaged.warc.gz is not a sound archive"):
        read_warc(spark, str(tmp_path)).collect()


def test_predicate_pushdown_matches_sql_semantics(spark, tmp_path):
    source = [
        (record_type, uri, b"x" * size)
        for record_type in ("a", "b", None)
        for uri in ("p:1", "q:2", None)
        for size in (0, 5)
    ]
    source = table(
        spark, source, "record_type string, target_uri string, payload binary"
    )
    write_warc(source, str(tmp_path), gzip_level=None, file_bytes=100)
    conditions = [
        "record_type != 'a' and target_uri like 'p%' and content_length > 2",
        "not (record_type <=> 'a') and target_uri not in ('q:2', 'r:3') and length(payload) = 0",
        "record_type is null and (target_uri like '%2' or content_length <= 0)",
    ]
    for condition in conditions:
        expected_df = (
            source.selectExpr("*", "length(payload) as content_length")
            .filter(condition)
            .select(source.columns)
        )
        assert_rows_equal(
            read_warc(spark, str(tmp_path), condition).select(source.columns),
            rows(expected_df),
        )


def test_filters_do_not_leak_between_scans_of_same_archive(spark, tmp_path):
    (tmp_path / "all.warc").write_bytes(LAYOUTS["plain"])
    archive_df = read_warc(spark, str(tmp_path), payloads=False)
    union_df = archive_df.filter("record_type = 'type0'").union(
        archive_df.filter("record_type = 'type1'")
    )
    assert rows(union_df.select("record_type", "payload")) == [
        ("type0", None),
        ("type1", None),
    ]
    assert archive_df.count() == len(RECORDS)


def test_edge_case_pages_round_trip_with_payload_deduplication(
    spark, as_if_large, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>long</p>\r\n\r\n" * 300_000
    pages = [(i, f"http://example.org/{i}", large_html) for i in range(30)]
    pages += [
        (None, "n", large_html),
        (29, "http://example.org/29", large_html),
        (40, "s", small_html),
        (41, "s", small_html),
    ]
    pages += [
        (42, None, None),
        (43, "a\r\nWARC-Type: forged", ""),
        (44, "l", huge_html),
    ]
    pages_df = with_conflicting_columns(table(spark, pages, PAGE_SCHEMA))
    write_warc(
        build_page_records(pages_df, captured_at=datetime(2026, 1, 2, tzinfo=UTC)),
        str(tmp_path),
    )

    expected = []
    for page_id, url, html in pages:
        is_revisit = html == large_html and page_id != 29
        url = (url or "about:blank").replace("\r\n", "%0D%0A")
        record_type, refers_to = ("revisit", 29) if is_revisit else ("response", None)
        expected.append((page_id, url, record_type, (html or "").encode(), refers_to))
    assert_rows_equal(read_pages(spark, str(tmp_path)), expected)
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert warc_bytes.count(large_html.encode()) == 2 and warc_bytes.count(
        b"WARC-Date: 2026-01-02T00:00:00Z"
    ) == len(pages)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(
        build_page_records(table(spark, [], PAGE_SCHEMA)), str(tmp_path / "none")
    )
    assert rows(read_pages(spark, str(tmp_path / "none"))) == []


def test_failed_task_attempt_removes_its_uncommitted_files(tmp_path):
    def generate_failing_batches():
        yield pa.record_batch({"payload": [b"one", b"two"]})
        raise OSError("the input is lost")

    with pytest.raises(OSError, match="the input is lost"):
        WarcWriter({"path": str(tmp_path), "fileBytes": "1"}).write(
            generate_failing_batches()
        )
    assert not list(tmp_path.iterdir())


def test_aborted_job_removes_only_its_own_uncommitted_files(tmp_path):
    writer = WarcWriter({"path": str(tmp_path)})
    batch = pa.record_batch({"payload": [b"one"]})
    writer.commit([writer.write(iter([batch]))])
    writer.write(iter([batch]))
    existing_files = sorted(tmp_path.iterdir())
    writer.abort([writer.write(iter([batch])), None])
    assert len(existing_files) == 2 and sorted(tmp_path.iterdir()) == existing_files


def test_failed_job_commits_no_records(spark, tmp_path):
    (tmp_path / "earlier.warc").write_bytes(LAYOUTS["plain"])
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('broken'), 'resource') as record_type"
    )
    with pytest.raises(Exception, match="broken"):
        write_warc(failing_df, str(tmp_path))
    assert read_warc(spark, str(tmp_path), payloads=False).count() == len(RECORDS)
