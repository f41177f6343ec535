"""Tests for WARC round trips, the on-disk format, and reading third-party archives."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from roadpace.definitions import get_sql_definition
from roadpace.llm.warc import read_chunks, resolve_records, warc_round_trip, write_warc
from tests.compare import assert_same_table, run_sql
from tests.llm.samples import PAGE_SCHEMA, create_df, with_conflicting_columns

ADVERSARIAL_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 5
EDGE_CASE_PAGES = [
    *(
        (page_id, "http://a.test/\r\nWARC-Type: x", ADVERSARIAL_PAYLOAD)
        for page_id in (9, 3, 3, 9, 5, None)
    ),
    *((page_id, None, "é" * 50) for page_id in (10, 11)),
    *((page_id, "", "é" * 49 + "e") for page_id in (12, 13)),
    (14, "http://a.test/", None),
    (15, "http://a.test/", ""),
    (-16, "http://a.test/", "long " * 500_000),
    (None, None, None),
]


@pytest.mark.parametrize(
    "pages", [None, EDGE_CASE_PAGES, []], ids=["given", "odd", "none"]
)
def test_round_trip_matches_sql_definition(spark, medium_dir, tmp_path, pages):
    data_dir = medium_dir if pages is None else str(tmp_path)
    if pages is not None:
        with_conflicting_columns(create_df(spark, pages, PAGE_SCHEMA)).write.parquet(
            f"{data_dir}/pages.parquet"
        )
    assert_same_table(
        warc_round_trip(spark, data_dir).toArrow(),
        run_sql(get_sql_definition("warc_round_trip"), data_dir),
    )


def test_chunks_reassemble_payloads_with_running_digest(spark, tmp_path):
    texts = ["", "x" * 10, "y" * 11, ADVERSARIAL_PAYLOAD]
    pages = create_df(
        spark,
        [(page_id, "http://a.test/", text) for page_id, text in enumerate(texts)],
        PAGE_SCHEMA,
    )
    assert write_warc(pages, str(tmp_path / "an archive"), chunk_bytes=7) == len(texts)
    payloads = {}
    for chunk in (
        read_chunks(spark, str(tmp_path / "an archive"), chunk_bytes=10)
        .orderBy("chunk_no")
        .collect()
    ):
        payload = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 10
        assert (chunk.bytes_so_far, chunk.sha256_so_far) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
    assert sorted(payload.decode() for payload in payloads.values()) == sorted(texts)


def test_record_conforms_to_warc_spec(spark, tmp_path):
    pages = create_df(spark, [(7, "http://a.test/", "hi")], PAGE_SCHEMA)
    write_warc(pages, str(tmp_path), datetime(2024, 1, 2, tzinfo=UTC))
    (archive,) = tmp_path.iterdir()
    header, block = gzip.decompress(archive.read_bytes()).decode().split("\r\n\r\n", 1)
    assert (
        block
        == "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    assert header.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert {
        "WARC-Date: 2024-01-02T00:00:00Z",
        f"Content-Length: {len(block) - 4}",
    } < set(header.split("\r\n"))
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


def test_reads_uncompressed_third_party_archive_and_rejects_truncated_file(
    spark, tmp_path
):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <id>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "whole.warc").write_bytes(record)
    (parsed_record,) = resolve_records(read_chunks(spark, str(tmp_path))).collect()
    assert parsed_record[:4] == (
        None,
        3,
        hashlib.sha256(b"abc").hexdigest(),
        "resource",
    )
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    with pytest.raises(PythonException, match="cut.warc is not a whole WARC file"):
        read_chunks(spark, str(tmp_path)).collect()
