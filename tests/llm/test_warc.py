"""Tests that WARC archives round-trip and that each record is read exactly once for any split size."""

import gzip
import io
import random
from collections import Counter
from datetime import datetime

import pytest

from starmart.llm.warc import read_archives, resolve_revisits, write_archives
from starmart.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    Record,
    encode_record,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import bag

PAGE_SCHEMA = "page_id long, url string, html string"
NOW = datetime(2023, 2, 1)


def record(block: bytes, level: int = 6) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_records_in_splits(
    content: bytes, split_bytes: int, report_damage: bool = False
) -> list[Record]:
    reader = ArchiveReader(io.BytesIO(content), len(content))
    return [
        rec
        for start in range(0, len(content), split_bytes)
        for rec in reader.records(
            start, min(start + split_bytes, len(content)), report_damage
        )
    ]


def read_blocks_in_splits(content: bytes, split_bytes: int) -> list[bytes]:
    return [rec.block for rec in read_records_in_splits(content, split_bytes)]


@pytest.mark.parametrize("split_bytes", [1, 7, 100, 4_096, 10**6])
def test_splits_ignore_false_record_boundaries_in_payloads(split_bytes):
    # Synthetic adversarial payloads, stored uncompressed: bare magic numbers, a plain gzip file and a nested archive.
    payloads = [
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"no record"),
        record(b"inner") * 3,
        b"",
        b"\r\n\r\n",
    ]
    assert (
        read_blocks_in_splits(
            b"".join(record(block, level=0) for block in payloads), split_bytes
        )
        == payloads
    )


def test_large_nested_archive_is_read_as_single_payload():
    rng = random.Random(1)
    blocks = [
        b"first",
        b"".join(record(rng.randbytes(900)) for _ in range(300)),
        b"last",
    ]
    assert read_blocks_in_splits(b"".join(map(record, blocks)), 20_000) == blocks


@pytest.mark.parametrize("split_bytes", [50, 333, 10**6])
@pytest.mark.parametrize("damaged_at", [20, 900, -20])
def test_corrupt_archive_raises_for_any_split_size(split_bytes, damaged_at):
    # Flip one bit to simulate corruption.
    content = bytearray(b"".join(record(b"block %d" % index) for index in range(20)))
    content[damaged_at] ^= 0x10
    with pytest.raises(CorruptArchiveError):
        read_blocks_in_splits(bytes(content), split_bytes)


@pytest.mark.parametrize("split_bytes", [9_000, 70_000, 10**7])
@pytest.mark.parametrize("damaged", [[0], [100], [299], [50, 200], [120, 121]])
def test_reader_recovers_from_corruption_and_covers_every_byte(split_bytes, damaged):
    rng = random.Random(3)
    blocks = [rng.randbytes(1_000) for _ in range(300)]
    # Truncate some gzip members to simulate corruption.
    content = b"".join(
        record(block)[: 500 if index in damaged else None]
        for index, block in enumerate(blocks)
    )
    records = read_records_in_splits(content, split_bytes, report_damage=True)
    assert [0, *(rec.stop for rec in records)] == [
        *(rec.start for rec in records),
        len(content),
    ]
    valid_blocks = [
        rec.block for rec in records if rec.headers["warc-type"] != "damaged"
    ]
    assert valid_blocks == [
        block for index, block in enumerate(blocks) if index not in damaged
    ]


def test_truncated_record_is_reported_as_row(spark, tmp_path):
    # The second record is deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(record(b"whole") + record(b"lost")[:30])
    records_df = read_archives(spark, str(tmp_path), split_bytes=40, report_damage=True)
    assert bag(
        records_df.selectExpr(
            "offset", "record_type", "string(payload)", "headers['skipped-bytes']"
        )
    ) == Counter(
        [(0, "resource", "whole", None), (len(record(b"whole")), "damaged", "", "30")]
    )


def test_pages_round_trip(spark, tmp_path, as_if_large):
    rng = random.Random(2)
    large_body, small_body = "é" * 500, "é" * 499
    bodies = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
        small_body,
        small_body,
        *[large_body] * 30,
    ]
    pages = [
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    pages += [
        pages[3],
        (None, None, large_body),
        (-1, "https://example.com/a\r\nWARC-Type: forged", "x"),
    ]
    archive_dir = str(tmp_path / "my crawl")
    write_archives(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        archive_dir,
        NOW,
    )

    records_df = resolve_revisits(
        read_archives(spark, archive_dir, split_bytes=5_000), "payload"
    ).selectExpr(
        "CAST(headers['page-id'] AS LONG) AS id",
        "CAST(payload AS STRING) AS html",
        "record_type",
        "CAST(headers['refers-to-page-id'] AS LONG) AS original",
    )
    last_page_id = len(bodies) - 1
    assert bag(records_df) == Counter(
        (
            (page_id, html, "revisit", last_page_id)
            if html == large_body and page_id not in (None, last_page_id)
            else (page_id, html or "", "response", None)
        )
        for page_id, _, html in pages
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1")
        for path in tmp_path.rglob("*.gz")
    )
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(pages, PAGE_SCHEMA), archive_dir, NOW)


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path), NOW)
    (tmp_path / "empty.warc.gz").touch()
    assert read_archives(spark, str(tmp_path)).collect() == []
