"""Write Parquet tables by full overwrite or dynamic partition overwrite."""

import posixpath
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from firstrung.sinks import files


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns)


def read_stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a possibly empty table with columns in schema order, including the partition column."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the table at `path`, removing all existing partitions."""
    _write(rows, path, partition_by, "static")


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    write_table(rows, path, partition_by)
    return read_stored_table(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: str,
    empty_partitions: Iterable[object] = (),
) -> None:
    """Overwrite the partitions present in `rows`, leaving all other partitions untouched.

    A partition with no remaining rows is absent from `rows`, so pass its value in
    `empty_partitions` to truncate it. Each value's string form must match its form in the directory
    name, as it does for dates and months.
    """
    _write(rows, path, partition_by, "dynamic")
    for value in empty_partitions:
        write_table(rows.drop(partition_by).limit(0), f"{path}/{partition_by}={value}")


def move_files(spark: SparkSession, folder: str, path: str) -> None:
    """Move the part files in `folder` into the table at `path`, without copying."""
    files.make_folder(spark, path)
    for part_file in files.matching(spark, f"{folder}/part-*"):
        files.rename(spark, part_file, f"{path}/{posixpath.basename(part_file)}")


def replace_by_files(
    spark: SparkSession, schema: StructType, folder: str, path: str
) -> None:
    """Overwrite the table at `path` with the part files in `folder`, which may be empty."""
    write_table(create_empty_df(spark, schema), path)
    move_files(spark, folder, path)


def cluster_rows(
    rows: DataFrame, cluster_by: Sequence[str], partition_by: str | None = None
) -> DataFrame:
    """Cluster rows so that filters on `cluster_by` can skip data using Parquet statistics.

    Without `partition_by`, files get disjoint key ranges. With it, each partition becomes one
    sorted file, which suits aggregates that have a few rows per partition.
    """
    if partition_by is None:
        return rows.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    # File-open overhead dominates here, not data size: a fixed task count keeps the write parallel.
    repartitioned_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), partition_by
    )
    return repartitioned_df.sortWithinPartitions(partition_by, *cluster_by)


def write_once(
    spark: SparkSession, path: str, version: str, write_fn: Callable[[], object]
) -> None:
    """Call `write_fn` to create the table at `path`, unless it was already written for `version`.

    An interrupted write is retried on the next call.
    """
    marker_path = f"{path}/_CREATED_FROM_{version}"
    if not files.exists(spark, marker_path):
        write_fn()
        files.touch(spark, marker_path)


def _write(
    rows: DataFrame, path: str, partition_by: str | None, overwrite_mode: str
) -> None:
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.parquet(path, partitionBy=partition_by)
