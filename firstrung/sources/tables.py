"""Source table readers. A table is the Parquet file or directory `<source_dir>/<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, min_by, struct, xxhash64

from firstrung.functions.title_rule import EXCLUDE, INCLUDE, Keyword, TitleRule
from firstrung.operators.bounded import collect_at_most
from firstrung.sources.schemas import SCHEMAS

# The title rule is manually maintained configuration of about a hundred keywords.
MAX_RULE_KEYWORDS = 10_000


class SchemaMismatchError(ValueError):
    """Raised when a stored table is missing a column of its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under `base_dir`."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def get_source_version(spark: SparkSession, source_dir: str, *table_names: str) -> str:
    """Return a fingerprint of the tables' current files, used to detect stale derived state.

    It hashes file paths, sizes and modification times without opening any file.
    """
    return _fingerprint_files(spark, source_dir, table_names, bit_xor("identity"))


def get_table_generation(spark: SparkSession, source_dir: str, name: str) -> str:
    """Return a fingerprint that is stable across appends and changes when the table is overwritten.

    It is derived from the oldest file, so it also detects overwrites by external writers.
    """
    oldest_file_hash = min_by("identity", struct("modificationTime", "path"))
    return _fingerprint_files(spark, source_dir, [name], oldest_file_hash)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_checked_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but raise on a missing column instead of filling it with nulls."""
    stored_columns = spark.read.parquet(table_path(source_dir, name)).columns
    missing = [column for column in SCHEMAS[name].names if column not in stored_columns]
    if missing:
        raise SchemaMismatchError(
            f"{table_path(source_dir, name)} lacks the columns {missing}"
        )
    return read_table(spark, source_dir, name)


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_files_per_batch: int
) -> DataFrame:
    """Read a source table as a file stream."""
    # The file source requires a plain path to be a directory; a glob also matches a single file.
    glob_pattern = table_path(source_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(glob_pattern)
    )


def read_title_rule(spark: SparkSession, source_dir: str) -> TitleRule:
    """Load the tech-title rule from the `title_rules` table."""
    rules_df = read_table(spark, source_dir, "title_rules")
    keywords = [
        Keyword(*row)
        for row in collect_at_most(rules_df, MAX_RULE_KEYWORDS, "title rules")
    ]
    unknown_effects = {keyword.effect for keyword in keywords} - {INCLUDE, EXCLUDE}
    if unknown_effects:
        raise ValueError(
            f"title_rules has effects other than include and exclude: {unknown_effects}"
        )
    return TitleRule(tuple(sorted(keywords)))


def _fingerprint_files(
    spark: SparkSession, source_dir: str, table_names: Sequence[str], agg_expr: Column
) -> str:
    paths = [table_path(source_dir, name) for name in table_names]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime")
    (fingerprint,) = files_df.withColumn("identity", file_hash).agg(agg_expr).first()
    return f"{(fingerprint or 0) % 2**64:016x}"
