"""Write pages to deduplicated archives, shuffling only headers to detect duplicate payloads."""

import gzip
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    struct,
    when,
)

from firstrung.functions.columns import with_column_once
from firstrung.llm.tasks import configure_worker_import_path
from firstrung.llm.text import let
from firstrung.llm.warc import records
from firstrung.operators.joins import lookup_join, size_aware_join
from firstrung.sinks import files
from firstrung.sinks.scratch import materialize

GZIP_LEVEL = 4

_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
) -> None:
    """Write one record per page, with new headers, to `.warc.gz` files in a new directory.

    When pages share a payload of at least `min_revisit_bytes`, the page with the largest id becomes
    the response record and the rest become revisit records. Null ids sort lowest, and ties go to
    the larger URL. Payloads may be string or binary, so archives can be round-tripped.

    A null payload is treated as empty, a null or empty URL becomes `about:blank`, and whitespace in
    URLs is percent-encoded. Rows are deduplicated on all three columns; other columns are ignored.
    Payloads are never truncated, and empty input produces an archive with no records.
    """
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    typed = pages.select(
        col(page_id).cast("bigint").alias("page_id"),
        records.target_uri(url).alias("uri"),
        coalesce(col(payload).cast("binary"), lit(b"")).alias("payload"),
    )
    captures = with_column_once(typed, "capture", _capture_metadata(date))
    captures = captures.select("capture.record_id", "capture", "payload")
    duplicates = materialize(_find_duplicate_captures(captures, min_revisit_bytes))

    revisits = duplicates.filter(col("original").isNotNull())
    repeated_ids = duplicates.filter(col("original").isNull()).select("record_id")
    responses = size_aware_join(
        captures, duplicates.select("record_id"), "record_id", "left_anti"
    )
    if not repeated_ids.isEmpty():
        repeated_responses = size_aware_join(
            captures, repeated_ids, "record_id", "left_semi"
        )
        responses = responses.union(repeated_responses.dropDuplicates(["record_id"]))

    capture = col("capture")
    response_records = responses.select(
        records.response_record(capture, date, col("payload"))
    )
    revisit_records = revisits.select(
        records.revisit_record(capture, date, col("original"))
    )
    _write_gzip_members(response_records.union(revisit_records).toDF("record"), path)


def _capture_metadata(date: str) -> Column:
    """Build a struct of a page's WARC header metadata. It sorts by page id, then URI."""

    def build_metadata(digest: Column) -> Column:
        record_key = concat_ws(" ", lit(date), digest, "uri", "page_id")
        return struct(
            "page_id",
            "uri",
            records.record_id(record_key).alias("record_id"),
            digest.alias("digest"),
            octet_length("payload").alias("payload_bytes"),
        )

    return let(records.payload_digest("payload"), build_metadata)


def _find_duplicate_captures(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return revisits with their `original`, and repeated responses with a null `original`."""
    headers = captures.groupBy("capture").count().select("*", "capture.digest")
    originals = headers.groupBy("digest").agg(
        F.max("capture").alias("original"), F.sum("count").alias("rows")
    )
    is_revisit = (col("capture") != col("original")) & (
        col("capture.payload_bytes") >= min_revisit_bytes
    )
    original = when(is_revisit, col("original")).alias("original")
    return (
        lookup_join(headers, originals.filter(col("rows") > 1), "digest", "inner")
        .filter(is_revisit | (col("count") > 1))
        .select("capture.record_id", "capture", original)
    )


def _write_gzip_members(records_df: DataFrame, path: str) -> None:
    """Write each record as a separate gzip member, as tools that seek within archives expect.

    Spark's text writer commits files safely on any file system and preserves raw bytes, but appends
    a separator to each row. A gzip member ends with the most significant byte of its uncompressed
    size, which is zero below 16 MB. That byte is stripped, and a NUL separator restores it.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, GZIP_LEVEL, mtime=0)
        return (compressed + _EMPTY_MEMBER if compressed[-1] else compressed)[:-1]

    @arrow_udf("binary")
    def compress(batch: pa.Array) -> pa.Array:
        return pa.array(
            (compress_record(record.as_py()) for record in batch), pa.binary()
        )

    spark = records_df.sparkSession
    configure_worker_import_path(spark)
    records_df.select(compress("record").cast("string")).write.text(
        path, "none", lineSep="\0"
    )
    for part_file in files.matching(spark, f"{path}/part-*.txt"):
        files.rename(spark, part_file, part_file.removesuffix(".txt") + records.SUFFIX)
