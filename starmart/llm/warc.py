"""Write web pages to gzipped WARC archives and read archives of any size in parallel.

Tasks open archives through Arrow's file systems: local or mounted disks, HDFS, S3 and the like.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.tasks import BLOCK_BYTES, blocks, map_batches, stored
from starmart.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    Record,
    encode_record,
)
from starmart.operators.lookup import lookup
from starmart.operators.skew import scan_partition_bytes
from starmart.sources.files import Folder

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    level: int = 4,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new or empty folder.

    The payload is the UTF-8 encoded HTML; null HTML becomes an empty payload. Identical payloads of
    at least `min_revisit_bytes` are deduplicated: the page with the highest ID is written as a
    response and the others as revisits of it. The `Page-ID` and `Refers-To-Page-ID` headers hold the
    IDs. A page with a null ID is always a response, a null URL omits the target URI header, and
    duplicate rows produce duplicate records. Other columns are ignored. `captured_at` is in UTC and
    `level` is the gzip compression level.

    Each task commits its archive by renaming a temporary file, so a retry overwrites its own output.
    """
    output_dir = Folder.at(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir.create()

    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Deduplicate on SHA-256: SHA-1 is conventional in WARC headers but vulnerable to collision attacks.
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        content_hash.alias("content"),
    )
    canonical_pages = (
        pages.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records = lookup(pages, stored(canonical_pages), "content", "left").drop("content")
    write_partition = partial(
        _write_archive,
        folder=str(output_dir),
        captured_at=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        level=level,
    )
    map_batches(records, write_partition, "archive string").write.format("noop").mode(
        "append"
    ).save()
    output_dir.write_text("_SUCCESS", "")


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    report_damage: bool = False,
) -> DataFrame:
    """Read every `*.warc.gz` file at or below `path`, expecting one gzip member per record.

    Files are divided into splits of `split_bytes` (default: `spark.sql.files.maxPartitionBytes`). A
    task scans its split for the gzip magic number, validates the candidate by decoding it, and reads
    the records that start inside the split. Small files share a task.

    Columns: `archive`, `offset`, `record_type`, `record_id`, `refers_to_id`, `url`, `headers` (keyed
    by lowercase name) and `payload` (empty for revisits). Missing headers are null. Empty files and
    folders produce no rows.

    A corrupt archive fails the job with the file name and byte offset. With `report_damage`, each
    corrupt byte range instead produces one row of type `damaged`, with the headers `reason` and
    `skipped-bytes`, and reading resumes at the next record that can be validated.
    """
    split_bytes = split_bytes or scan_partition_bytes(spark)
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = listing.select("path", "length").where("length > 0")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        -(-total_bytes // split_bytes), spark.sparkContext.defaultParallelism
    )
    splits = files.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    read_partition = partial(
        _read_splits, split_bytes=split_bytes, report_damage=report_damage
    )
    return map_batches(
        splits.repartition(num_partitions),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the response it references, or with nulls if that is missing.

    `payload` is supported, but prefer passing the few columns derived from it.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        records.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(F.max(F.struct(*columns)).alias("_response"))
    )
    resolved_cols = {
        name: F.when(is_revisit, F.col("_response")[name]).otherwise(F.col(name))
        for name in columns
    }
    return (
        lookup(records, responses, "refers_to_id", "left")
        .withColumns(resolved_cols)
        .drop("_response")
    )


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(url.replace("s3a://", "s3://", 1), safe="/:@"))


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, captured_at: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in blocks(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    filesystem, root = _resolve_filesystem(folder)
    archive_path = f"{root}/pages-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BLOCK_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_encode_page(page, folder, captured_at, level))
    filesystem.move(temp_path, archive_path)
    yield pa.record_batch({"archive": [archive_path]})


def _encode_page(page: dict, crawl_uri: str, captured_at: str, level: int) -> bytes:
    page_id = page["page_id"]
    canonical_id = page["original"]
    payload = page["payload"]
    is_revisit = page_id is not None and canonical_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            crawl_uri, page_id, digest := hashlib.sha1(payload).digest()
        ),
        "WARC-Date": captured_at,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(crawl_uri, canonical_id, digest)
        headers["Refers-To-Page-ID"] = canonical_id
    return encode_record(
        headers, _HTTP_HEADERS % len(payload) + (b"" if is_revisit else payload), level
    )


def _record_id(crawl_uri: str, page_id: int | None, digest: bytes) -> str:
    """Build a deterministic record ID, so a revisit can reference a response without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{crawl_uri}#{page_id}-{digest.hex()}').urn}>"


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int, report_damage: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        url = unquote(split["path"])
        for record in _read_split_records(
            url, split["length"], split["start"], split_bytes, report_damage
        ):
            rows.append(_record_to_row(record, url))
            buffered_bytes += len(record.block) + record.stop - record.start
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_split_records(
    url: str, file_size: int, start: int, split_bytes: int, report_damage: bool
) -> Iterator[Record]:
    filesystem, path = _resolve_filesystem(url)
    with filesystem.open_input_file(path) as file:
        try:
            yield from ArchiveReader(file, file_size).records(
                start, min(start + split_bytes, file_size), report_damage
            )
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{url}: {error}") from error


def _record_to_row(record: Record, url: str) -> dict:
    return {
        "archive": url,
        "offset": record.start,
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "refers_to_id": record.headers.get("warc-refers-to"),
        "url": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "payload": record.payload(),
    }
