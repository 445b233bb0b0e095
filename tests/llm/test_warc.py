import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_text, sample_rows
from tests.support import assert_same_rows, collect_rows
from trendspark.llm.queries import archived_pages
from trendspark.llm.skew import skew_aware_left_join
from trendspark.llm.warc import (
    normalize_archives,
    read_index,
    read_records,
    write_archives,
)
from trendspark.llm.warc_records import CorruptArchiveError, rewrite_as_members
from trendspark.settings import MAX_BROADCAST_ROWS

# Synthetic records in the style of a third-party crawler. The second has a payload that resembles a WARC record.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length:\r\n 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: x:y\r\nContent-Length: 15\r\n\r\n"
    b"\xff\r\n\r\nWARC/1.0\r\n\r\n\r\n",
]


def brute_force(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        response_id = max(
            (n for n, other in payloads if other == payload and n is not None),
            default=None,
        )
        refers_to = (
            response_id if len(payload) >= 1000 and response_id != page_id else None
        )
        record_type = "response" if refers_to is None else "revisit"
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), record_type, refers_to


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, corpus_folder, lower_limit, configure, max_broadcast_rows
):
    lower_limit(MAX_BROADCAST_ROWS, max_broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    pages = sample_rows("pages", "page_id", "url", "html", size="sf0.001")
    pages += [(n, "http://a.example/", "é" * 500) for n in (100, 102, 101, 102, None)]
    pages += [(n, None, "x" * 999) for n in (110, 111)] + [
        (-5, "", "z" * 1000),
        (0, "", "z" * 1000),
    ]
    pages += [
        (120, "a b\r\nWARC-Type: revisit", None),
        (121, "é", ""),
        (122, "u", "\r\n\r\nWARC/1.1\r\n"),
    ]
    pages += [(None, "u", random_text(1, 300_000))]
    assert_same_rows(
        archived_pages(spark, corpus_folder(pages=pages)), brute_force(pages)
    )


def test_join_above_broadcast_limit_avoids_skew_from_hot_or_small_payloads(
    spark, lower_limit, configure
):
    lower_limit(MAX_BROADCAST_ROWS, 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    small_payload_key, hot_key = 0, 1
    df = spark.range(1200, numPartitions=8).selectExpr(
        "id", "if(id % 3 < 2, id % 3, 2 + id div 6) AS hash"
    )
    groups_df = (
        df.filter(F.col("hash").between(hot_key, 100))
        .groupBy("hash")
        .agg(F.count("*").alias("size"), F.max("id"))
    )
    joined_df = skew_aware_left_join(
        df, "hash", groups_df, groups_df.count(), F.col("hash") != small_payload_key
    )
    assert_same_rows(joined_df, df.join(groups_df, "hash", "left"))
    assert (
        joined_df.groupBy("hash", F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 400 // 8
    )


def test_normalize_preserves_bytes_and_writes_one_gzip_member_per_record(
    spark, table, tmp_path
):
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    sources_df = table(
        "archive string", *[(str(tmp_path / "crawl.warc.gz"),)] * 2, (None,)
    )
    [(_, archive, n_records)] = collect_rows(
        normalize_archives(sources_df, str(tmp_path / "seekable"))
    )
    content = Path(archive.removeprefix("file:")).read_bytes()
    assert n_records == 2 and gzip.decompress(content) == b"".join(THIRD_PARTY_RECORDS)
    index_df = read_index(spark, str(tmp_path / "seekable"))
    assert [
        gzip.decompress(content[offset : offset + length])
        for offset, length in sorted(collect_rows(index_df, "offset", "length"))
    ] == THIRD_PARTY_RECORDS
    assert collect_rows(read_records(index_df.filter("url = 'x:y'")), "payload") == [
        (b"\xff\r\n\r\nWARC/1.0\r\n",)
    ]


def test_write_archives_rolls_over_at_size_limit(table, tmp_path):
    pages_df = table(
        "page_id bigint, url string, html string, hash int",
        *[(n, "u", random_text(n, 200), 0) for n in range(9)],
    )
    archives = collect_rows(
        write_archives(pages_df.coalesce(1), str(tmp_path), archive_bytes=3000)
    )
    streams = [
        gzip.decompress(Path(archive.removeprefix("file:")).read_bytes())
        for (archive,) in archives
    ]
    assert sorted(stream.count(b"WARC/1.1") for stream in streams) == [1, 2, 2, 2, 2]


# Each input is deliberately corrupted for the test.
@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_RECORDS[1][:30],
        THIRD_PARTY_RECORDS[1][:-9],
        b"<html>\r\n\r\n",
        b"WARC/1.0\r\nA: b\r\n\r\n",
    ],
)
def test_corrupt_stream_raises_error(damaged):
    with pytest.raises(CorruptArchiveError):
        list(
            rewrite_as_members(
                io.BytesIO(THIRD_PARTY_RECORDS[0] + damaged), io.BytesIO(), level=1
            )
        )
