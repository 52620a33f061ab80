"""Corpus-wide removal of exact and near-duplicate lines.

Lines are normalised to lower-case words, so case, punctuation and spacing are ignored. Exact
duplicates are aggregated before any comparison, so even a line shared by a third of all documents
costs only one row per task. Distinct lines are materialized once, with their text, and clustered by
`similar_lines` using a SimHash of their distinct words. Documents are shuffled only for rewriting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from firstrung.llm.line_features import features, normalised
from firstrung.llm.simhash import BLOCK_BITS
from firstrung.llm.similar_lines import (
    FINGERPRINT_WORDS,
    TILE_LINES,
    similar_line_groups,
)
from firstrung.llm.text import document_key, let, unique_column_name
from firstrung.operators.joins import lookup_join, size_aware_join
from firstrung.session import overridden
from firstrung.sinks.scratch import materialize, workspace

MIN_SIMILARITY = 0.8
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def dedup_lines(
    documents_df: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    block_bits: int = BLOCK_BITS,
    doc_id: str = "doc_id",
    text: str = "text",
    output: str = "removed_lines",
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Remove duplicate lines from each text and add the removed line numbers as `output`.

    The first occurrence in each connected component of lines is kept unchanged, ordered by document
    id (nulls last) and then zero-based line number. Edit similarity is computed on the characters
    of the normalised lines. All exact duplicates are found, as are all near-duplicates whose
    fingerprints are within `similar_lines.MAX_DISTANCE`. Runtime is quadratic in the number of
    distinct lines. `block_bits` and `tile_lines` affect how work is partitioned, never the result.

    All rows are returned, with '' if every line is removed. Null text stays null, and lines with no
    letters or digits are always kept. Rows with the same id and text are treated as one document
    and get the same result.
    """
    key_col = unique_column_name(documents_df, "document")
    removed_col = unique_column_name(documents_df, "removed")
    texts_df = documents_df.select(document_key(doc_id, text), text).toDF(
        "document", "text"
    )
    spark = documents_df.sparkSession
    with workspace(spark) as store, overridden(spark, _COMPRESSION_CONF):
        occurrences_df = _explode_lines(texts_df)
        lines_df = store(_distinct_lines(occurrences_df, min_similarity)).filter(
            col("length") > 0
        )
        groups_df = similar_line_groups(
            lines_df, _select_line_texts, min_similarity, block_bits, tile_lines
        )
        locations_df = store(
            occurrences_df.select("place", unhex(md5("text")).alias("digest"))
        )
        removals_df = materialize(
            _find_lines_to_remove(locations_df, lines_df, groups_df)
        ).toDF(key_col, removed_col)

    removed_line_numbers = coalesce(removed_col, array())
    return (
        documents_df.withColumn(key_col, document_key(doc_id, text))
        .join(removals_df.hint("shuffle_hash"), key_col, "left")
        .withColumns(
            {
                text: _remove_lines(col(text), removed_line_numbers),
                output: removed_line_numbers,
            }
        )
        .drop(key_col, removed_col)
    )


def _explode_lines(texts_df: DataFrame) -> DataFrame:
    lines_df = texts_df.select(
        "document", posexplode(split("text", "\n")).alias("number", "raw")
    )
    text = normalised(texts_df.sparkSession, col("raw")).alias("text")
    location = struct("document", "number").alias("place")
    return lines_df.filter(col("raw") != "").select(location, text)


def _distinct_lines(occurrences_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return each distinct line with its first occurrence, count, features and a generated id.

    The ids are arbitrary but stable once materialized; results do not depend on their values.
    """
    spark = occurrences_df.sparkSession
    line_features = features(spark, col("text"), FINGERPRINT_WORDS, 1 - min_similarity)
    return (
        occurrences_df.groupBy("text")
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
        .withColumn("described", line_features)
        .select("text", "first", "copies", "described.*")
        .withColumn("line", monotonically_increasing_id())
    )


def _select_line_texts(lines: DataFrame) -> DataFrame:
    return lines.select("line", "fingerprint", "length", "text")


def _find_lines_to_remove(
    occurrences_df: DataFrame, lines: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Return the sorted line numbers to remove for each affected document."""
    grouped_df = materialize(
        size_aware_join(lines, groups_df, "line", "left")
        .filter((col("copies") > 1) | col("group").isNotNull())
        .select("digest", "first", coalesce("group", "line").alias("group"))
    )
    first_occurrences_df = grouped_df.groupBy("group").agg(
        F.min("first").alias("kept_place")
    )
    duplicates_df = lookup_join(grouped_df, first_occurrences_df, "group").select(
        "digest", "kept_place"
    )
    return (
        lookup_join(occurrences_df, duplicates_df, "digest", "inner")
        .filter(~col("place").eqNullSafe(col("kept_place")))
        .groupBy("place.document")
        .agg(sort_array(collect_set("place.number")))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    return when(
        size(line_numbers) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
