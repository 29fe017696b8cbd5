"""Test WARC round trips and handcrafted malformed files. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, random_text
from waitscope.llm.warc import ArchiveLayout, read_warc, resolve_revisits, write_warc
from waitscope.llm.warc_records import (
    HTTP_RESPONSE_HEADER,
    MalformedArchiveError,
    extract_http_payload,
)

PAGE_SCHEMA = "page_id long, url string, html string"
TINY_LAYOUT = ArchiveLayout(file_bytes=3000, segment_bytes=200, chunk_bytes=37)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block: bytes, **fields) -> bytes:
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def continuation_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    if segment_number == 1:
        return record(block, Type="resource", Record_ID=origin_id, Segment_Number=1)
    length_field = (
        {} if total_length is None else {"Segment_Total_Length": total_length}
    )
    return record(
        block,
        Type="continuation",
        Segment_Origin_ID=origin_id,
        Segment_Number=segment_number,
        **length_field,
    )


def read_files(spark, directory, contents: list[bytes]):
    paths = [directory / f"{i}.warc" for i in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_bytes(content)
    return read_warc(
        spark.createDataFrame([(str(path),) for path in paths], "path string")
    )


def test_chunk_extensions_and_trailers_are_dropped():
    body = b"4;x=1\r\n0\r\n\r\r\nA \r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
    assert extract_http_payload(HTTP_RESPONSE_HEADER + body) == b"0\r\n\r0123456789"
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc", b"1\r\nab\r\n0\r\n\r\n", b"x\r\n", b"f" * 40 + b"\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(MalformedArchiveError):
        extract_http_payload(HTTP_RESPONSE_HEADER + body)


def test_round_trip_with_segments_in_different_files(spark, many_partitions, tmp_path):
    rng = random.Random(0)
    htmls = EDGE_CASE_TEXTS + [random_text(rng, rng.randint(1, 300)) for _ in range(20)]
    htmls.append(random_text(rng, 8000))
    htmls += rng.choices(htmls, k=30)
    pages_df = spark.createDataFrame(
        [(n, f"http://a/{n}", html) for n, html in enumerate(htmls)], PAGE_SCHEMA
    )
    manifest_df = write_warc(pages_df, str(tmp_path), TINY_LAYOUT)
    assert manifest_df.count() > 20

    records_df = read_warc(manifest_df).filter("record_type != 'warcinfo'")
    payloads = [(html or "").encode() for html in htmls]
    last_page_id = {payload: n for n, payload in enumerate(payloads)}
    actual = [
        (row.url, row.payload, row.fault) for row in sort_by_id(records_df, "page_id")
    ]
    assert actual == [
        (f"http://a/{n}", p if last_page_id[p] == n else None, None)
        for n, p in enumerate(payloads)
    ]

    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert [
        tuple(row)
        for row in sort_by_id(resolve_revisits(records_df).select(*columns), "page_id")
    ] == [
        (
            n,
            len(p),
            digest(p),
            *(
                ("response", None)
                if last_page_id[p] == n
                else ("revisit", last_page_id[p])
            ),
        )
        for n, p in enumerate(payloads)
    ]


def test_faults_are_reported_without_affecting_other_records(spark, tmp_path):
    plain_records = [
        continuation_record("whole", 3, b"ef", 6),
        continuation_record("gap", 3, b"ef", 6),
        continuation_record("long", 1, b"ab"),
        continuation_record("clash", 2, b"cd", 4),
        continuation_record("open", 1, b"ab"),
        continuation_record("whole", 2, b"cd"),
        record(
            b"ab",
            Type="resource",
            Record_ID="digest",
            Payload_Digest=f"sha1:{digest(b'')}",
        ),
    ]
    gzip_records = [
        continuation_record("whole", 2, b"cd"),
        continuation_record("whole", 1, b"ab"),
        continuation_record("gap", 1, b"ab"),
        continuation_record("long", 2, b"cd", 5),
        continuation_record("clash", 1, b"ab"),
        continuation_record("clash", 2, b"xy", 4),
        continuation_record("headless", 2, b"cd", 4),
        record(b"", Type="revisit", Record_ID="orphan", Refers_To="nobody"),
    ]
    truncated = (
        record(b"ok", Type="resource", Record_ID="before") + record(b"lost" * 9)[:-20]
    )
    records_df = read_files(
        spark,
        tmp_path,
        [
            b"".join(plain_records),
            gzip.compress(b"".join(gzip_records)),
            truncated,
            b"",
        ],
    )
    assert {
        row.record_id: row.fault or row.payload for row in records_df.collect()
    } == {
        "whole": b"abcdef",
        "gap": "missing segment",
        "open": "missing segment",
        "headless": "missing segment",
        "long": "wrong total length",
        "clash": "conflicting segments",
        "digest": "wrong payload digest",
        "orphan": None,
        "before": b"ok",
        None: "damaged file: record is cut off",
    }
    orphan = resolve_revisits(records_df).filter("record_id = 'orphan'").first()
    assert orphan.fault == "response is missing"


def test_handles_nulls_duplicate_rows_small_payloads_and_column_collisions(
    spark, tmp_path
):
    html = "x" * 500
    rows = [
        (None, None, html),
        (3, "a b\r\nX: y", html),
        (3, "a b\r\nX: y", html),
        (4, "", "s"),
        (5, "c", "s"),
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS original"
    )
    layout = ArchiveLayout(segment_bytes=200, min_revisit_bytes=2)
    records_df = resolve_revisits(
        read_warc(write_warc(pages_df, str(tmp_path), layout))
    )
    pages_df = records_df.filter("record_type != 'warcinfo'").select(
        "page_id", "url", "refers_to", "payload_bytes"
    )
    assert [tuple(row) for row in sort_by_id(pages_df, "page_id")] == [
        (None, None, 3, 500),
        (3, "a%20b%0D%0AX:%20y", None, 500),
        (3, "a%20b%0D%0AX:%20y", None, 500),
        (4, "", None, 1),
        (5, "c", None, 1),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    manifest_df = write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert resolve_revisits(read_warc(manifest_df)).collect() == []
