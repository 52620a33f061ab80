"""Split CSV files into numbered records in parallel, even if quoted fields contain line breaks.

Spark's `multiLine` option reads each file in a single task. This module instead reads files as
plain text, in blocks of lines. Whether a block starts inside a quoted field is unknown up front, so
a first pass summarizes both cases, and running totals over those small summaries resolve each
block's quote state and record offset. Records are then assembled per block; only the few that span
blocks are shuffled a second time.
"""

import posixpath
import re
from collections import Counter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    last,
    left,
    length,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)

from firstrung.functions.csv_cells import ends_inside_quotes
from firstrung.operators.ranking import running_total, with_exclusive_running_total
from firstrung.session import overridden
from firstrung.sinks.scratch import materialize
from firstrung.sinks.tables import replace_table
from firstrung.sources.schemas import CSV_RECORDS

_COMPRESSION_SUFFIX = r"\.(?:gz|bz2|zst)$"
_BLOCK_KEYS = ("file_name", "offset")


def store_records(
    spark: SparkSession, input_dir: str, glob_pattern: str, path: str
) -> DataFrame:
    """Overwrite the table at `path` with the records of matching files anywhere under `input_dir`.

    Files must be UTF-8 and uniquely named, and may be compressed. Lines end in LF or CRLF.
    """
    # Every pass must use the same file splits, even if the cluster is resized between passes.
    split_conf = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
    }
    with overridden(spark, split_conf):
        lines = _read_lines(spark, input_dir, glob_pattern)
        _require_distinct_names(lines.inputFiles())
        block_offsets = materialize(_compute_block_offsets(_summarize_blocks(lines)))
        return replace_table(
            _assemble_records(
                _merge_lines_into_fragments(
                    lines.join(block_offsets, list(_BLOCK_KEYS))
                )
            ),
            path,
        )


def _read_lines(spark: SparkSession, input_dir: str, glob_pattern: str) -> DataFrame:
    """Read each line with its block keys and its ending quote state for both starting states."""
    lines = spark.read.text(
        input_dir, lineSep="\n", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return lines.select(
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("place"),
        ends_inside_quotes("value", begins_inside=False).alias("opens"),
        ends_inside_quotes("value", begins_inside=True).alias("stays_open"),
        make_valid_utf8("value").alias("text"),
    )


def _normalize_file_name(url: str) -> str:
    return re.sub(_COMPRESSION_SUFFIX, "", unquote(posixpath.basename(url)))


def _require_distinct_names(urls: list[str]) -> None:
    for name, file_count in Counter(map(_normalize_file_name, urls)).items():
        if file_count > 1:
            raise ValueError(f"several files are named {name}")


def _with_quote_states(
    segments: DataFrame, order_col: str, *partition_cols: str
) -> DataFrame:
    """Add `begins_inside`: whether each segment (a line or block) starts inside quotes.

    Element 0 assumes that the first segment starts outside quotes, and element 1 inside. A segment
    preserves the quote state, toggles it, or resets it to a fixed value. The current state is
    therefore the last reset value, inverted once for each toggle since.
    """
    preceding = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens = col("opens")
    stays_open = col("stays_open")
    flips = col("flips")
    reset_state = when(opens == stays_open, opens.cast("int") + flips)
    last_reset_state = last(reset_state, ignorenulls=True).over(preceding)
    states = (
        (coalesce(last_reset_state, lit(case)) + flips) % 2 == 1 for case in (0, 1)
    )
    flip_counts = segments.withColumn(
        "flips", count_if(opens & ~stays_open).over(preceding)
    )
    return flip_counts.withColumn("begins_inside", array(*states)).drop("flips")


def _ends_inside_quotes(begins_inside: Column) -> Column:
    return when(begins_inside, col("stays_open")).otherwise(col("opens"))


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Compute each block's ending quote state and record start count for both starting states."""
    start_states = [col("begins_inside")[case] for case in (0, 1)]
    return (
        _with_quote_states(lines.drop("text"), "place", *_BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS)
        .agg(
            max_by(_ends_inside_quotes(start_states[0]), "place").alias("opens"),
            max_by(_ends_inside_quotes(start_states[1]), "place").alias("stays_open"),
            array(*(count_if(~in_quotes) for in_quotes in start_states)).alias("begun"),
        )
    )


def _compute_block_offsets(summaries: DataFrame) -> DataFrame:
    """Resolve each block's starting quote state (`case`) and record offsets.

    `records_before` counts records started earlier in the file; `ids_before` counts records in
    earlier files.
    """
    record_count = col("begun")
    blocks = materialize(
        _with_quote_states(summaries, "offset", "file_name")
        .withColumn("case", col("begins_inside")[0].cast("int"))
        .withColumn("begun", get(record_count, col("case")))
        .withColumn(
            "records_before",
            running_total(record_count, "offset", "file_name") - record_count,
        )
    )
    counts_by_file = (
        blocks.groupBy("file_name")
        .agg(F.sum(record_count).alias("records"))
        .orderBy("file_name")
    )
    ranked_files = materialize(
        counts_by_file.withColumn("rank", monotonically_increasing_id())
    )
    file_offsets = with_exclusive_running_total(
        ranked_files, "ids_before", col("records"), "rank"
    )
    return blocks.join(file_offsets, "file_name").select(
        *_BLOCK_KEYS, "case", "records_before", "ids_before"
    )


def _merge_lines_into_fragments(lines: DataFrame) -> DataFrame:
    """Concatenate each block's lines into records, of which the first and last may be partial."""
    in_quotes = get("begins_inside", col("case"))
    records_started = running_total((~in_quotes).cast("int"), "place", *_BLOCK_KEYS)
    sorted_lines = sort_array(collect_list(struct("place", "text")))
    # Escape plus signs: they are literal in a path, but form decoding turns them into spaces.
    decoded_name = url_decode(replace("file_name", lit("+"), lit("%2B")))
    return (
        _with_quote_states(lines, "place", *_BLOCK_KEYS)
        .withColumn("record_no", col("records_before") + records_started)
        .withColumn("record_id", col("ids_before") + col("record_no"))
        .groupBy(*_BLOCK_KEYS, "record_id", "record_no")
        .agg(
            array_join(sorted_lines["text"], "\n").alias("record_text"),
            bool_or(~in_quotes).alias("is_first"),
            bool_or(~_ends_inside_quotes(in_quotes)).alias("is_last"),
        )
        .withColumn("file_name", regexp_replace(decoded_name, _COMPRESSION_SUFFIX, ""))
    )


def _assemble_records(fragments: DataFrame) -> DataFrame:
    text = col("record_text")
    has_trailing_cr = col("is_last") & text.endswith("\r")
    stripped_text = when(has_trailing_cr, left(text, length(text) - 1)).otherwise(text)
    fragments = fragments.withColumn("record_text", stripped_text)

    is_complete = col("is_first") & col("is_last")
    sorted_fragments = sort_array(collect_list(struct("offset", text)))
    reassembled = (
        fragments.filter(~is_complete)
        .groupBy("record_id", "file_name", "record_no")
        .agg(array_join(sorted_fragments["record_text"], "\n").alias("record_text"))
    )
    return (
        fragments.filter(is_complete)
        .select(*CSV_RECORDS.names)
        .unionByName(reassembled)
    )
