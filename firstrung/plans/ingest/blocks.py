"""Land a download that was delivered as byte blocks.

A line feed is a record delimiter if an even number of quotes precede it in the file. That count
depends on earlier blocks, so delimiters are counted per block for both parities. Running totals
over these counts give each block's starting quote parity and record offset. All blocks can then be
split in parallel, regardless of file size.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    decode,
    encode,
    get,
    isnull,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from firstrung.functions.columns import with_column_once
from firstrung.operators.concurrency import run_concurrently
from firstrung.operators.joins import size_aware_join
from firstrung.operators.ranking import deduplicate_by_key, with_exclusive_running_total
from firstrung.plans.audits.landing import LANDED_SOURCES
from firstrung.sinks.scratch import materialize, new_scratch_path, working_folder
from firstrung.sinks.tables import read_stored_table, replace_by_files, write_table
from firstrung.sources.tables import read_table, table_path

# Lake table that preserves the content of records with invalid UTF-8 or an unknown source.
UNREADABLE_RECORDS = "unreadable_records"

_FILE_KEYS = ("source", "file_name")
# Blocks are decoded as Latin-1, one character per byte. The record-end sentinel is outside Latin-1.
_BYTES, _RECORD_END = "ISO-8859-1", chr(256)
_BYTE_ORDER_MARK = r"\A\xEF\xBB\xBF"


def land_download(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Split the files in `download_blocks` into numbered records and overwrite the landing tables.

    If a block was resent, its latest version is used. Records with invalid UTF-8 or an unknown
    source go to the `unreadable_records` table; the former are returned with a null `record_text`.
    """
    lake_dir = lake_dir or new_scratch_path(spark, "lake")
    blocks = read_table(spark, source_dir, "download_blocks")
    with_offsets = size_aware_join(
        blocks, materialize(_compute_block_offsets(blocks)), "block_id", "inner"
    )
    records = _assemble_records(_split_into_fragments(with_offsets))

    is_readable = col("record_text").isNotNull() & col("source").isin(*LANDED_SOURCES)
    routed = records.withColumn(
        "table", when(is_readable, col("source")).otherwise(UNREADABLE_RECORDS)
    )
    paths = {
        name: table_path(lake_dir, name)
        for name in (*LANDED_SOURCES, UNREADABLE_RECORDS)
    }
    with working_folder(spark, lake_dir) as staging_dir:
        write_table(routed, staging_dir, "table")
        publish = partial(replace_by_files, spark, records.schema)
        run_concurrently(
            spark,
            *(partial(publish, f"{staging_dir}/table={n}", paths[n]) for n in paths),
        )

    stored_tables = (
        read_stored_table(spark, path, records.schema) for path in paths.values()
    )
    return reduce(DataFrame.union, stored_tables).select(
        *_FILE_KEYS, "record_no", "record_text"
    )


def _split_on_quotes(blocks: DataFrame) -> DataFrame:
    """Split each block on quotes into `stretches`, alternating unquoted and quoted segments."""
    return with_column_once(blocks, "stretches", split(decode("content", _BYTES), '"'))


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks and compute the `quotes_before`, `ends_before` and `first_id` offsets."""

    def count_line_feeds(parity: int) -> Column:
        segments = F.filter("stretches", lambda _, index: index % 2 == parity)
        return size(split(array_join(segments, ""), "\n")) - 1

    block_stats = _split_on_quotes(blocks).select(
        *_FILE_KEYS,
        "block_no",
        "block_id",
        (size("stretches") - 1).alias("quotes"),
        array(count_line_feeds(0), count_line_feeds(1)).alias("line_feeds"),
    )
    latest = materialize(
        deduplicate_by_key(block_stats, [*_FILE_KEYS, "block_no"], ["block_id"])
    )
    quote_offsets = with_exclusive_running_total(
        latest, "quotes_before", col("quotes"), "block_no", *_FILE_KEYS
    )
    delimiter_count = get("line_feeds", (col("quotes_before") % 2).cast("int"))
    record_offsets = with_exclusive_running_total(
        materialize(quote_offsets),
        "ends_before",
        delimiter_count,
        "block_no",
        *_FILE_KEYS,
    )
    offsets = with_exclusive_running_total(
        materialize(record_offsets), "first_id", delimiter_count + 1, "block_id"
    )
    return offsets.select("block_id", "quotes_before", "ends_before", "first_id")


def _split_into_fragments(blocks: DataFrame) -> DataFrame:
    """Split each block on record delimiters. Its first and last fragments may be partial records."""

    def mark_delimiters(segment: Column, index: Column) -> Column:
        is_unquoted = (col("quotes_before") + index) % 2 == 0
        marked_segment = replace(segment, lit("\n"), lit(_RECORD_END))
        return when(is_unquoted, marked_segment).otherwise(segment)

    fragments = split(
        array_join(transform("stretches", mark_delimiters), '"'), _RECORD_END
    )
    split_blocks = with_column_once(_split_on_quotes(blocks), "pieces", fragments)
    fragment_index = col("number")
    return split_blocks.select(
        "*", posexplode("pieces").alias("number", "piece")
    ).select(
        *_FILE_KEYS,
        (col("ends_before") + fragment_index + 1).alias("record_no"),
        (col("first_id") + fragment_index).alias("piece_id"),
        (fragment_index < size("pieces") - 1).alias("is_ended"),
        "block_no",
        "piece",
    )


def _assemble_records(fragments: DataFrame) -> DataFrame:
    sorted_fragments = sort_array(collect_list(struct("block_no", "piece")))
    records = fragments.groupBy(*_FILE_KEYS, "record_no").agg(
        F.min("piece_id").alias("record_id"),
        bool_or("is_ended").alias("is_ended"),
        array_join(sorted_fragments["piece"], "").alias("text"),
    )
    text = col("text")
    is_terminated = col("is_ended")
    without_bom = when(
        col("record_no") == 1, regexp_replace(text, _BYTE_ORDER_MARK, "")
    )
    without_cr = when(is_terminated & text.endswith("\r"), left(text, length(text) - 1))
    content = encode(without_cr.otherwise(text), _BYTES)
    return (
        records.withColumn("text", without_bom.otherwise(text))
        .filter(is_terminated | (text != ""))
        .withColumn("record_text", try_validate_utf8(content.cast("string")))
        .withColumn("content", when(isnull("record_text"), content))
        .drop("text", "is_ended")
    )
