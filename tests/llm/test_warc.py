import base64
import gzip
import hashlib
import json
import re

import pyarrow as pa
import pytest

from closebook.llm import queries
from closebook.llm.warc import archive, records
from closebook.llm.warc.urls import target_uri, url_key
from tests.llm.samples import EDGE_CASE_TEXTS, sorted_rows, table

RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def make_pages_df(spark, rows):
    rows = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    return rows.selectExpr("*", "1 AS page", "2 AS payload", "3 AS content", "4 AS key")


def brute_force_records(rows, min_revisit_bytes=0):
    rows = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    response_id_by_payload = {
        payload: page_id for page_id, payload in sorted_rows(rows)
    }
    for page_id, payload in rows:
        is_revisit = (
            page_id != response_id_by_payload[payload]
            and len(payload) >= min_revisit_bytes
        )
        type_and_reference = (
            ("revisit", response_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://www.Example.org:443/A/b?z=1&a=2#top": "org,example)/a/b?a=2&z=1",
        "http://someone@blog.example.org:8080": "org,example,blog:8080)/",
        "example.org?q": "org,example)/?q",
        "http://example.org/a b\r\nc": "org,example)/a%20b%20%20c",
        None: "about:blank)/",
    }
    urls_df = table(spark, zip(expected_keys), url=pa.string())
    assert (
        dict(urls_df.select("url", url_key(target_uri("url"))).collect())
        == expected_keys
    )


def test_sample_round_trip(spark, sample):
    expected = brute_force_records(queries.read(spark, sample, "pages").collect())
    assert sorted_rows(queries.archived_pages(spark, sample)) == sorted_rows(expected)


def test_round_trip_with_edge_case_pages_and_skewed_urls_and_payloads(
    spark, like_a_cluster, tmp_path
):
    # The third payload deliberately mimics a WARC record boundary.
    payloads = [
        "hot",
        "hot",
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n",
        *EDGE_CASE_TEXTS,
    ]
    urls = [
        "http://hot.example.org/",
        "http://hot.example.org/",
        None,
        "",
        "not a\nurl",
        "http://ü.example/🙂 ",
    ]
    rows = [
        (n, urls[n % 7] if n % 7 < 6 else f"http://{n}.example.org", payloads[n % 11])
        for n in range(300)
    ]
    rows += [
        rows[-1],
        rows[0],
        (None, None, "hot"),
        (None, None, "alone"),
        (5, urls[0], "long" * 1_000_000),
    ]
    archive.write_archive(
        make_pages_df(spark, rows), str(tmp_path), file_bytes=9000, block_lines=7
    )
    captures_df = archive.fetch_captures(make_pages_df(spark, rows), str(tmp_path))
    assert sorted_rows(captures_df[RECORD_COLUMNS]) == sorted_rows(
        brute_force_records(rows)
    )
    assert sorted_rows(captures_df["page_id", "payload"]) == sorted_rows(
        (n, (html or "").encode()) for n, _, html in rows
    )
    shards_df = spark.read.parquet(f"{tmp_path}/index/shards")
    assert (
        shards_df.filter("'org,example,hot)/' BETWEEN first_key AND last_key").count()
        > 1
    )


def test_writes_standard_warc_and_lookup_reads_only_matching_index_block(
    spark, tmp_path
):
    rows = [
        (n, f"http://example.org/{n:03d}", ["tiny", "large enough"][n % 2])
        for n in range(200)
    ]
    archive.write_archive(
        make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=5, block_lines=4
    )
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("records/*.warc.gz")
    ).decode()
    [referenced_id] = set(re.findall(r"WARC-Refers-To: (\S+)", content))
    assert content.count("WARC-Type: revisit") == 99
    assert content.count(f"WARC-Type: response\r\nWARC-Record-ID: {referenced_id}") == 1

    # Deliberately truncate each index shard to its first block, so the lookup cannot read any others.
    for directory_path in tmp_path.glob("index/*.directory.json"):
        shard_path = directory_path.with_name(
            directory_path.name.replace("directory.json", "cdxj.gz")
        )
        lines = gzip.decompress(shard_path.read_bytes()).splitlines()
        assert lines == sorted(lines)
        shard_path.write_bytes(
            shard_path.read_bytes()[: json.loads(directory_path.read_text())[0][2]]
        )
    lookup_df = table(
        spark,
        [("https://www.example.org/001#top",), ("http://unknown.example.com",)],
        url=pa.string(),
    )
    assert sorted_rows(
        archive.fetch_captures(lookup_df, str(tmp_path))[RECORD_COLUMNS]
    ) == [list(brute_force_records(rows, 5))[1]]


def test_rejects_truncated_record():
    record_bytes = records.decompress(
        records.pack({"WARC-Type": "resource"}, b"content")
    )
    with pytest.raises(ValueError, match="whole"):
        records.unpack(records.compress(record_bytes[:-6]))


def test_empty_table(spark, tmp_path):
    archive.write_archive(make_pages_df(spark, []), str(tmp_path))
    assert (
        archive.fetch_captures(
            make_pages_df(spark, [(1, "http://example.org", "")]), str(tmp_path)
        ).count()
        == 0
    )
