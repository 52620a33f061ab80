"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is written to Parquet and read back as the next stage's input, so losing an
executor never recomputes more than part of one stage.

Every stage processes full texts of any length and accepts empty input. All but the last preserve
the input columns, including extra ones. The first stage drops null and empty texts, and the third
drops duplicate rows. Deduplication always keeps the record with the smallest id, nulls last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from firstrung.llm import bpe
from firstrung.llm.line_dedup import dedup_lines
from firstrung.llm.near_duplicates import drop_near_duplicates
from firstrung.llm.packing import pack_documents
from firstrung.llm.quality import filter_quality_documents
from firstrung.llm.queries import with_checksum
from firstrung.llm.tables import ensure_parallelism, read_corpus_table
from firstrung.llm.text import unique_column_name
from firstrung.sinks.scratch import new_scratch_path, workspace
from firstrung.sinks.tables import read_stored_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet every quality threshold, dropping null and empty texts."""
    return filter_quality_documents(ensure_parallelism(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each first occurrence, and recompute `n_chars`."""
    removed_col = unique_column_name(docs, "removed_lines")
    deduped_df = dedup_lines(ensure_parallelism(docs), output=removed_col).drop(
        removed_col
    )
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash group. Documents with no lines left form one group."""
    return drop_near_duplicates(ensure_parallelism(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a 2,048-token sequence."""
    return with_checksum(
        pack_documents(bpe.encode(ensure_parallelism(docs), bpe.load_vocabulary()))
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the written chunks.

    Output goes to `output_dir`, which must not exist yet, or by default to a new directory under
    the shared scratch path. Intermediate results are deleted. Empty input gives empty output.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "packed")
    with workspace(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        packed_df = last_stage(spark, docs, sf_dir)
        packed_df.write.parquet(output_dir)
    return read_stored_table(spark, output_dir, packed_df.schema)
