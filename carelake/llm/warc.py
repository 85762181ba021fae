"""Read and write Zstandard-compressed WARC web archives.

Tasks stream the files through ``pyarrow.fs``, so an archive may be larger than a task's memory. The
folder must be accessible to both Spark and Arrow: a shared mount, HDFS, S3, GCS or Azure.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import ascii_uppercase, digits

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnotnull,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha1,
    sha2,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.functions.records import alias_columns, record
from carelake.llm.corpus import materialize_for_join, text_or_empty
from carelake.llm.warc_format import (
    HEADER_TERMINATOR,
    WarcError,
    read_records,
    write_frames,
)
from carelake.llm.workers import ship_library
from carelake.operators.joins import lookup
from carelake.session import scratch_table
from carelake.sources.files import AtomicFileStore

WARC_SUFFIX = ".warc.zst"
RECORD_SCHEMA = (
    "file string, offset bigint, headers map<string, string>, http_headers map<string, string>, "
    "payload binary, error string"
)
BATCH_BYTES = 4 << 20
BATCH_RECORDS = 1000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_CRAWL_TIME = datetime.fromtimestamp(0, UTC)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the ``*.warc.zst`` files under ``path`` as one ``RECORD_SCHEMA`` row per record.

    Header names are lowercased. The payload is the HTTP body, or the entire content block for
    non-HTTP records. A record that is corrupt or exceeds ``max_record_bytes`` fails the job if
    ``strict``, and otherwise produces a row with ``error`` set. A folder without archives returns
    an empty DataFrame.
    """
    ship_library(spark)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{WARC_SUFFIX}", recursiveFileLookup=True
    )
    read_partition = partial(_read, to_arrow_schema(schema), strict, max_record_bytes)
    return files_df.select("_metadata.file_path").mapInArrow(read_partition, schema)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    crawled_at: datetime = DEFAULT_CRAWL_TIME,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per page to a new folder and return the files written.

    Uses the ``page_id``, ``url`` and ``html`` columns and ignores the rest. Identical payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a
    response and the others as revisit records that refer to it and have no body. Null html becomes
    an empty payload and a null URL becomes ``about:blank``. Duplicate rows produce duplicate
    records, and a page with a null id is a revisit if any page with an id has the same payload.

    Each task renames its completed archive to a per-partition name, so retries are idempotent.
    """
    output_store = AtomicFileStore(pages_df.sparkSession, folder)
    if output_store.exists():
        raise FileExistsError(f"{folder} exists already.")
    output_store.create("_STARTED", "")
    ship_library(pages_df.sparkSession)

    payload = text_or_empty("html").cast("binary")
    pages_df = pages_df.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    # Deduplicate on SHA-256: SHA-1 is the conventional WARC digest, but collisions can be crafted.
    pages_df = pages_df.withColumn("content", unhex(sha2("payload", 256)))
    duplicates_df = (
        pages_df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    records_df = lookup(
        pages_df, materialize_for_join(duplicates_df), "content"
    ).select(_serialize_record(crawled_at))
    written_df = records_df.mapInArrow(
        partial(_write_partition, output_store.uri, level),
        "file string, records bigint",
    )
    files_df = scratch_table(written_df)
    output_store.create("_SUCCESS", "")
    return files_df


def extract_pages(records_df: DataFrame) -> DataFrame:
    """Extract pages, with payload size and digest, from records written by ``write_archives``."""

    def parse_page_id(header_name: str) -> Column:
        return regexp_extract(col("headers")[header_name], r":(-?\d+)>$", 1).try_cast(
            "bigint"
        )

    record_type = col("headers")["warc-type"]
    computed_stats = record(
        size=octet_length("payload").cast("bigint"), digest=_sha1_base32(col("payload"))
    )
    declared_stats = record(
        size=col("http_headers")["content-length"].try_cast("bigint"),
        digest=substring_index(col("headers")["warc-payload-digest"], ":", -1),
    )
    with_stats_df = records_df.withColumn(
        "whole",
        when(record_type == "revisit", declared_stats).otherwise(computed_stats),
    )
    return with_stats_df.select(
        *alias_columns(
            page_id=parse_page_id("warc-record-id"),
            payload_bytes="whole.size",
            payload_digest="whole.digest",
            record_type=record_type,
            refers_to=parse_page_id("warc-refers-to"),
            url=col("headers")["warc-target-uri"],
            payload="payload",
        )
    )


def _sha1_base32(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest, converting every ten hex digits to eight characters."""
    chunks = transform(
        regexp_extract_all(sha1(payload), lit(".{10}"), 0),
        lambda chunk: lpad(conv(chunk, 16, 32), 8, "0"),
    )
    return translate(
        array_join(chunks, ""),
        (digits + ascii_uppercase)[:32],
        ascii_uppercase + "234567",
    )


def _serialize_record(crawled_at: datetime) -> Column:
    """Serialize a page as a binary WARC record."""
    crawled_at_utc = crawled_at.astimezone(UTC)

    def build_record_id(id_col: str) -> Column:
        return concat_ws(
            "", lit(f"<urn:page:{crawled_at_utc:%Y%m%d%H%M%S}:"), id_col, lit(">")
        )

    def build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
        lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
        return concat(
            concat_ws("\r\n", lit(first_line), *lines).cast("binary"),
            lit(HEADER_TERMINATOR),
        )

    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(col("original"))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length("payload"),
        },
    )
    target_uri = coalesce(
        nullif(col("url").cast("string"), lit("")), lit("about:blank")
    )
    for unsafe_char in "\r\n\t ":
        target_uri = replace(
            target_uri, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}")
        )
    warc_header = build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": build_record_id("page_id"),
            "WARC-Date": f"{crawled_at_utc:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": target_uri,
            "WARC-Payload-Digest": concat(lit("sha1:"), _sha1_base32(col("payload"))),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, build_record_id("original")),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": octet_length(http_header) + octet_length(body),
        },
    )
    return concat(warc_header, http_header, body, lit(HEADER_TERMINATOR)).alias(
        "record"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_partition(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first_record := next(records, None)) is None:
        return
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_pending-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as sink:
        num_records = write_frames(chain([first_record], records), sink, level)
    file_name = f"part-{TaskContext.get().partitionId():05d}{WARC_SUFFIX}"
    fs.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch({"file": [f"{folder}/{file_name}"], "records": [num_records]})


def _read(
    schema: pa.Schema,
    strict: bool,
    max_record_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_stream(path, compression=None) as source:
            for entry in read_records(
                io.BufferedReader(source, BATCH_BYTES), max_record_bytes
            ):
                if strict and "error" in entry:
                    raise WarcError(
                        f"{uri} at byte {entry['offset']}: {entry['error']}"
                    )
                rows.append({"file": uri, **entry})
                buffered_bytes += len(entry.get("payload", b""))
                if buffered_bytes >= BATCH_BYTES or len(rows) == BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
