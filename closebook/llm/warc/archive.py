"""Write pages to WARC files with payload deduplication, and fetch them by URL.

An archive is a folder with ``records`` and ``index`` subfolders. File names are unique, and only files from tasks
that Spark committed are indexed, so failed or duplicate task attempts are safe.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, sha2, struct, unhex

from closebook.llm import files
from closebook.llm.corpus import sanitize_text
from closebook.llm.tasks import Columns, to_column_batches, map_arrow_batches, iter_rows
from closebook.llm.warc import records
from closebook.llm.warc.index import BLOCK_LINES, search_index, write_index
from closebook.llm.warc.urls import target_uri, url_key
from closebook.plans.joins import skew_join
from closebook.plans.staging import prompt_shuffle_cleanup, stage, staging_scope
from closebook.sources.folders import Folder

FILE_BYTES = 1 << 30
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_OPEN_FILES = 32
_BYTE_RANGE_TYPE = "struct<filename: string, offset: bigint, length: bigint>"
_ENTRY_SCHEMA = f"url string, record {_BYTE_RANGE_TYPE}, original {_BYTE_RANGE_TYPE}"
_FETCH_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload binary, payload_bytes bigint, payload_digest string"
)

Row = dict[str, Any]


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new ``folder`` and build the index.

    The folder must be accessible to all executors. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the highest ID is written as a response and the rest as revisits of it. Null
    payloads become empty, null URLs become ``about:blank`` and null IDs sort lowest. Duplicate rows each get a record
    of the same type. Empty input produces an empty archive.
    """
    spark = pages.sparkSession
    folder = Folder(spark, folder).location
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        struct(
            col("page_id").cast("long").alias("page_id"), target_uri("url").alias("url")
        ).alias("page"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    responses = captures.groupBy("content").agg(F.max("page").alias("response"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return to_column_batches(
            _write_files(iter_rows(batches), f"{folder}/records", date, file_bytes),
            "content",
        )

    with staging_scope(spark), prompt_shuffle_cleanup(spark):
        flagged_captures = skew_join(captures, responses, ["content"]).withColumn(
            "revisits",
            expr(f"page != response AND length(payload) >= {min_revisit_bytes:d}"),
        )
        locations = stage(
            map_arrow_batches(
                flagged_captures,
                write_partition,
                f"url string, content binary, revisits boolean, record {_BYTE_RANGE_TYPE}",
            )
        )
        originals = (
            locations.filter("NOT revisits")
            .groupBy("content")
            .agg(F.min("record").alias("original"))
        )
        entries = skew_join(locations, originals, ["content"]).select(
            url_key(col("url")).alias("key"),
            expr(
                "to_json(struct(url, record, IF(revisits, original, NULL) AS original)) AS entry"
            ),
        )
        write_index(stage(entries), f"{folder}/index", block_lines)


def fetch_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Fetch all captures that share a URL key with a value in the ``url`` column, using byte-range reads.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page ID of a revisit's response), and the full
    ``payload`` with its ``payload_bytes`` and base32 SHA-1 ``payload_digest``. Each capture is returned once, and
    unknown URLs produce no rows. A payload digest mismatch fails the job.
    """
    folder = Folder(urls.sparkSession, folder).location
    keys = urls.select(target_uri("url").alias("url")).select(
        url_key(col("url")).alias("key")
    )
    matches = search_index(keys, f"{folder}/index")
    entries = matches.select(from_json("entry", _ENTRY_SCHEMA).alias("entry")).select(
        "entry.record", "entry.original"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return to_column_batches(
            _read_records(iter_rows(batches), f"{folder}/records"), "payload"
        )

    return map_arrow_batches(
        entries.sortWithinPartitions("record"), read_partition, _FETCH_SCHEMA
    )


def _write_files(
    captures: Iterator[Row], folder: str, date: str, file_bytes: int
) -> Iterator[Row]:
    """Write a task's captures, rolling over to a new file at ``file_bytes``, and yield each record's location."""
    for first_capture in captures:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with files.create(f"{folder}/{filename}") as stream:
            stream.write(_build_warcinfo_record(filename, date))
            for capture in chain([first_capture], captures):
                member = _build_page_record(capture, date)
                location = {
                    "filename": filename,
                    "offset": stream.tell(),
                    "length": len(member),
                }
                stream.write(member)
                url = capture["page"]["url"]
                yield {
                    "url": url,
                    "content": capture["content"],
                    "revisits": capture["revisits"],
                    "record": location,
                }
                if stream.tell() >= file_bytes:
                    break


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return records.pack(
        fields, b"software: closebook\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(capture: Row, date: str) -> bytes:
    page = capture["page"]
    response = capture["response"]
    payload = capture["payload"]
    make_record_id = partial(_record_id, content=capture["content"], date=date)
    fields = {
        "WARC-Type": "revisit" if capture["revisits"] else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = page["page_id"]
    if not capture["revisits"]:
        return records.pack(fields, records.build_http_header(len(payload)) + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(response),
        "WARC-Refers-To-Target-URI": response["url"],
        "WARC-Refers-To-Date": date,
    }
    return records.pack(fields, records.build_http_header(len(payload)))


def _record_id(page: Row, content: bytes, date: str) -> str:
    """Return a deterministic record ID so that a revisit can reference a response written by another task."""
    name = f"{page['url']} {page['page_id']} {content.hex()} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_records(entries: Iterator[Row], folder: str) -> Iterator[Row]:
    open_cached = lru_cache(_MAX_OPEN_FILES)(files.open_random_access)

    @lru_cache(4)
    def read_record(filename: str, offset: int, length: int) -> records.Record:
        return records.unpack(
            open_cached(f"{folder}/{filename}").read_at(length, offset)
        )

    for entry in entries:
        record = read_record(**entry["record"])
        response = read_record(**entry["original"]) if entry["original"] else record
        payload = response.payload
        digest = record.fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if _digest(payload) != digest:
            raise ValueError(
                f"The payload of {entry['record']} does not have its digest"
            )
        yield {
            "page_id": _page_id(record),
            "url": record.fields["WARC-Target-URI"],
            "record_type": record.fields["WARC-Type"],
            "refers_to": _page_id(response) if entry["original"] else None,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }


def _page_id(record: records.Record) -> int | None:
    return int(record.fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in record.fields else None


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
