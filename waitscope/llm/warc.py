"""Write pages to WARC files, and read WARC files with segmented records and chunked payloads.

Each task streams its own files. A record's segments may span several files, so only segmented
records are shuffled: their segments are grouped by origin ID, sorted, and validated against the
total length declared in the last segment.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.folders import qualify_path
from waitscope.llm import warc_records as records
from waitscope.llm.batches import chunk_by_size, stream_groups, stream_rows
from waitscope.llm.files import repartition_files, open_new_file, write_manifest
from waitscope.llm.warc_records import MalformedArchiveError, build_gzipped_record
from waitscope.operators.checkpoints import (
    checkpoint_with_metrics,
    checkpoint_as_parquet,
)
from waitscope.operators.joins import broadcast_if_small, salted_lookup
from waitscope.sources.file_access import open_file

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_CONTENT_TYPE = "application/http; msgtype=response"

# Output columns copied directly from WARC header fields.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to_id": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_HEADER_SCHEMA = ", ".join(f"{name} string" for name in ("path", *_FIELD_COLUMNS))
_SEGMENT_SCHEMA = (
    f"{_HEADER_SCHEMA}, origin string, number long, total_length long, block binary"
)
_RECORD_SCHEMA = f"""
    {_HEADER_SCHEMA}, n_segments int, payload binary, payload_bytes long, payload_digest string, fault string
"""


@dataclass(frozen=True)
class ArchiveLayout:
    """File, record segment and HTTP chunk sizes, in bytes."""

    file_bytes: int = 1 << 30
    segment_bytes: int = 1 << 14
    chunk_bytes: int = 1 << 12
    # Payloads smaller than this are stored in full instead of being deduplicated as revisits.
    min_revisit_bytes: int = 0


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per ``page_id``, ``url``, ``html`` row and return each file's ``path``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among pages with identical
    payloads, the one with the largest ID is written as a response and the rest as revisits of it;
    null IDs sort lowest. Large responses are split into segments, which may span files. A null ID
    or URL is omitted from the record, and spaces and control characters in URLs are
    percent-encoded. Duplicate rows produce duplicate records, and empty input produces no files.
    Fails if the folder has already been written.
    """
    output_dir = qualify_path(pages.sparkSession, folder)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        members = (
            member
            for page in rows
            for member in _build_page_records(page, date, layout)
        )
        for file_members in chunk_by_size(members, len, layout.file_bytes):
            filename, sink = open_new_file(output_dir, ".warc.gz")
            with sink:
                sink.write(_build_warcinfo_record(filename, date))
                sink.writelines(file_members)
            yield {"path": f"{output_dir}/{filename}"}

    annotated_pages = _with_original_page_id(pages, layout.min_revisit_bytes)
    return write_manifest(
        stream_rows(annotated_pages, write_partition, "path string"), output_dir
    )


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC files listed in ``path`` into one row per logical record.

    Each row has the main header fields, ``n_segments``, ``payload`` (the dechunked HTTP body, the
    raw block for non-HTTP records, or null for revisits), ``payload_bytes`` and the base32 SHA-1
    ``payload_digest``. Duplicate continuation records are counted once.

    No records are silently dropped. A record with a missing or conflicting segment, a total length
    mismatch, invalid framing or a digest mismatch has a ``fault`` and no payload. A corrupt file
    yields the records before the corruption, followed by a row with only ``path`` and ``fault``.
    """

    def read_unsegmented(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            _decode_record(record, [record["block"]])
            for record in _read_segments(rows)
            if not record["origin"]
        )

    def read_segmented(rows: Iterator[dict]) -> Iterator[dict]:
        return (record for record in _read_segments(rows) if record["origin"])

    # Scanning the files twice is cheaper than persisting or shuffling the unsegmented records.
    paths = repartition_files(archives.select("path").dropna())
    segments = stream_rows(paths, read_segmented, _SEGMENT_SCHEMA)
    reassembled = stream_groups(
        segments, ["origin"], "number", _reassemble_segments, _RECORD_SCHEMA
    )
    all_records = stream_rows(paths, read_unsegmented, _RECORD_SCHEMA).union(
        reassembled
    )
    return all_records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit in the output of ``read_warc`` to its response, and drop ``payload``.

    A revisit gets the response's payload size and digest, and its page ID as ``refers_to``.
    Revisits with no matching valid response get a ``fault``.
    """
    metadata = checkpoint_as_parquet(records_df.drop("payload"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        metadata.filter(
            "record_type = 'response' AND fault IS NULL AND record_id IS NOT NULL"
        )
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(
            F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
                "response"
            )
        )
    )
    joined = salted_lookup(
        metadata.filter(is_revisit), responses, ["refers_to_id"], "record_id", "left"
    )
    revisits = joined.withColumns(
        {
            "refers_to": F.col("response.page_id"),
            "payload_bytes": F.col("response.payload_bytes"),
            "payload_digest": F.col("response.payload_digest"),
            "fault": F.when(F.col("response").isNull(), "response is missing"),
        }
    )
    non_revisits = metadata.filter(~is_revisit)
    return revisits.drop("response").unionByName(non_revisits, allowMissingColumns=True)


def _with_original_page_id(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the ID of the page that a revisit refers to, or null for other pages."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    candidates = checkpoint_as_parquet(
        hashed_pages.filter(F.length("payload") >= min_bytes).select(
            "page_id", "content"
        )
    )
    originals = (
        candidates.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits, metrics = checkpoint_with_metrics(
        salted_lookup(candidates, originals, ["content"], "page_id")
        .filter("NOT page_id <=> original")
        .select(F.struct("page_id", "content").alias("page"), "original")
        .distinct(),
        rows=F.count("*"),
    )
    revisits = broadcast_if_small(revisits, metrics["rows"])
    joined = hashed_pages.join(
        revisits, F.struct("page_id", "content") == F.col("page"), "left"
    )
    return joined.drop("page")


def _build_page_records(
    page: dict, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    record_id = _record_id(page["page_id"], page["content"])
    url = page["url"] and re.sub(
        r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", page["url"]
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{records.sha1_base32(page['payload'])}",
        "Content-Type": _HTTP_CONTENT_TYPE,
    }
    if page["original"] is not None:
        fields["WARC-Type"], fields["WARC-Profile"] = "revisit", _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], page["content"])
        yield build_gzipped_record(fields, records.HTTP_RESPONSE_HEADER)
        return

    block = records.build_chunked_response(page["payload"], layout.chunk_bytes)
    segment_size = layout.segment_bytes
    fields["WARC-Segment-Number"] = 1 if len(block) > segment_size else None
    yield build_gzipped_record(fields, block[:segment_size])
    for segment_number, start in enumerate(
        range(segment_size, len(block), segment_size), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_number),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_size >= len(block) else None
            ),
        }
        yield build_gzipped_record(continuation, block[start : start + segment_size])


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return build_gzipped_record(
        fields, b"software: waitscope\r\nformat: WARC File Format 1.1\r\n"
    )


def _record_id(*key_parts: object) -> str:
    """Return a deterministic ID, so a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, repr(key_parts))}>"


def _read_segments(archives: Iterator[dict]) -> Iterator[dict]:
    """Yield every physical record. For segments, ``origin`` is the ID of the first segment."""
    for archive in archives:
        with io.BufferedReader(open_file(archive["path"]), 1 << 20) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw, mode="rb")
                if raw.peek()[:2] == b"\x1f\x8b"
                else raw
            )
            try:
                for fields, block in records.read_records(stream):
                    yield archive | _parse_segment(fields, block)
            except (
                MalformedArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                yield archive | _parse_segment({}, b"") | {
                    "fault": f"damaged file: {error}"
                }


def _parse_segment(fields: dict[str, str], block: bytes) -> dict:
    header = {column: fields.get(name) for column, name in _FIELD_COLUMNS.items()}
    segment_number = records.parse_int_field(fields, "warc-segment-number")
    origin = (
        fields.get("warc-segment-origin-id", header["record_id"])
        if segment_number
        else None
    )
    total_length = records.parse_int_field(fields, "warc-segment-total-length")
    return header | {
        "origin": origin,
        "number": segment_number,
        "total_length": total_length,
        "block": block,
    }


def _reassemble_segments(segments: Iterator[dict]) -> Iterator[dict]:
    """Reassemble one origin's sorted segments, yielding a record per copy of the first segment."""
    blocks: dict[int, bytes] = {}
    header_counts: dict[tuple, int] = {}
    total_length = fault = None
    for segment in segments:
        segment_number = segment["number"]
        block = segment.pop("block")
        if blocks.setdefault(segment_number, block) != block:
            fault = "conflicting segments"
        if segment_number == 1 or not header_counts:
            header = tuple((segment | {"record_id": segment["origin"]}).items())
            header_counts[header] = header_counts.get(header, 0) + 1
        total_length = segment["total_length"]
    if total_length is None or max(blocks) != len(blocks):
        fault = "missing segment"
    elif sum(map(len, blocks.values())) != total_length:
        fault = fault or "wrong total length"
    for header, count in header_counts.items():
        record = _decode_record(dict(header, fault=fault), list(blocks.values()))
        yield from (record for _ in range(count))


def _decode_record(header: dict, blocks: list[bytes]) -> dict:
    """Decode a record's payload and verify its digest."""
    record = header | {"n_segments": len(blocks)}
    if record.get("fault") or record["record_type"] == "revisit":
        return record
    payload = b"".join(blocks)
    try:
        if (record["content_type"] or "").lower().startswith("application/http"):
            payload = records.extract_http_payload(payload)
    except MalformedArchiveError as error:
        return record | {"fault": str(error)}
    digest = records.sha1_base32(payload)
    expected_digest = (record["stated_digest"] or "").upper()
    if re.fullmatch(
        "SHA1:[A-Z2-7]{32}", expected_digest
    ) and not expected_digest.endswith(digest):
        return record | {"fault": "wrong payload digest"}
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
