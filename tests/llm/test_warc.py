"""Tests for WARC round trips and for skipping payloads that a query does not need."""

import base64
import gzip
import hashlib
import io
import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from loadbay.llm.jobs import archive_pages
from loadbay.llm.tables import SCHEMAS
from loadbay.llm.warc.pages import pages_to_records
from loadbay.llm.warc.records import CorruptArchiveError, serialise_record, read_records
from loadbay.llm.warc.source import read_warc, write_warc
from loadbay.operators import joins
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, write_corpus
from tests.support import assert_rows, make_df

# Synthetic records that mimic another tool's output: older WARC/1.0 format, with a folded header.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\n"
    b"Content-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http;msgtype=response\r\nContent-Length: 27\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nWARC/1.0\r\n\r\n",
]


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:6],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    urls = [None, "http://a.example/é b", "http://a.example/\r\nWARC-Type: forged"]
    pages = [(i, urls[i % 3], text) for i, text in enumerate(texts)]
    pages += [pages[3], pages[12], (None, None, "one")]
    ids_by_payload = defaultdict(list)
    for page_id, _, text in pages:
        ids_by_payload[(text or "").encode()].append(page_id)
    expected = []
    for payload, page_ids in ids_by_payload.items():
        metadata = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        max_id = max(set(page_ids) - {None})
        kinds = [
            ("response", None) if n == max_id else ("revisit", max_id) for n in page_ids
        ]
        expected += [
            (page_id, *metadata, *kind) for page_id, kind in zip(page_ids, kinds)
        ]
    target = tmp_path / "two words"
    assert_rows(
        archive_pages(spark, write_corpus(tmp_path, pages=pages), str(target)), expected
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in target.glob("*/*")
    )
    assert archive_bytes.count(b"Two words") == 1


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_payloads_below_min_size_are_not_deduplicated(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (n, "http://a.example/", text)
        for n, text in enumerate(["ab", "ab", "abc", "abc"])
    ]
    pages = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], rows), "payload", "content", "original"
    )
    type_counts = (
        pages_to_records(pages, min_revisit_bytes=3).groupBy("record_type").count()
    )
    assert_rows(type_counts, [("response", 3), ("revisit", 1)])


def test_plain_and_gzipped_files_yield_same_records(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "empty.warc").touch()
    (tmp_path / "_hidden.warc").write_bytes(b"no archive")
    columns = ["record_type", "other_headers", "http_headers", "payload"]
    records = read_warc(spark, str(tmp_path), columns)
    warcinfo_row = ("warcinfo", (("x-note", "one two"),), None, b"hi")
    assert records.filter("record_type = 'warcinfo'").count() == 3
    assert_rows(
        records, [warcinfo_row, ("response", (), "HTTP/1.0 200 OK", b"WARC/1.0")] * 3
    )
    loaded_df = spark.read.format("warc").load(str(tmp_path))
    assert (
        loaded_df.filter("record_type = 'warcinfo'").count(),
        loaded_df.count(),
    ) == (3, 6)


def test_filter_pushdown_and_column_pruning_skip_payload_decoding(spark, tmp_path):
    # This record's payload is deliberately corrupted, so any attempt to decode it fails.
    corrupt = bytearray(
        serialise_record({"WARC-Type": "resource"}, random.randbytes(99_000), 1)
    )
    corrupt[50_000:50_100] = bytes(100)
    valid = serialise_record(
        {"WARC-Type": "response", "WARC-Target-URI": "http://a.b/"}, b"ok", 1
    )
    (tmp_path / "a.warc.gz").write_bytes(corrupt + valid)
    path = str(tmp_path)
    columns = ["record_type", "target_uri", "content_length", "payload"]
    for condition in (
        "record_type in ('response', 'revisit')",
        "not endswith(target_uri, '.png')",
        "content_length < 10 and length(payload) = 2",
    ):
        filtered_df = read_warc(spark, path, columns, F.expr(condition))
        assert_rows(filtered_df.select("payload"), [(b"ok",)])
    assert read_warc(spark, path, ["record_type"]).count() == 2
    with pytest.raises(PythonException, match="a.warc.gz"):
        read_warc(spark, path).collect()
    assert read_warc(spark, path, keep_going=True).first().damage


@pytest.mark.parametrize(
    "whole",
    [
        THIRD_PARTY_RECORDS[1],
        gzip.compress(THIRD_PARTY_RECORDS[1]),
        serialise_record({}, b"x" * 9, 1),
    ],
)
def test_truncated_file_raises_corrupt_archive_error(whole):
    for size in range(1, len(whole) - 4):
        with pytest.raises(CorruptArchiveError):
            list(read_records(io.BytesIO(whole[:size]), size))


def test_files_roll_over_and_are_packed_into_partitions(spark, tmp_path):
    payloads = [random.randbytes(1000) for _ in range(12)]
    write_warc(
        make_df(spark, "payload binary", zip(payloads)).coalesce(1), str(tmp_path), 1500
    )
    assert len(list(tmp_path.iterdir())) == 6
    records = read_warc(spark, str(tmp_path), ["payload"], partition_bytes=2 << 20)
    assert_rows(records, zip(payloads))
    assert records.select(F.spark_partition_id()).distinct().count() == 3


def test_data_source_works_in_new_session_on_another_thread(spark, tmp_path):
    session = spark.newSession()
    source_dir = write_corpus(tmp_path, pages=[(1, None), (2, None)])
    with ThreadPoolExecutor() as pool:
        records = pool.submit(archive_pages, session, source_dir).result()
    assert_rows(records.select("page_id", "refers_to"), [(1, 2), (2, None)])


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    records = spark.range(0, 2, 1, 2).selectExpr(
        "map(if(id = 0, 'A', 'a b'), '') other_headers"
    )
    with pytest.raises(PythonException, match="no valid name"):
        write_warc(records, str(tmp_path))
    assert read_warc(spark, str(tmp_path)).isEmpty()
