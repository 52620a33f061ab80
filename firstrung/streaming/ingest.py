"""Streaming ingestion of postings files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from firstrung.functions.dates import date_of_millis
from firstrung.operators.joins import size_aware_join
from firstrung.plans.ingest.postings import (
    LOADED_LAKE_FILES,
    lake_file_metadata,
    parse_postings,
)
from firstrung.plans.ingest.records import ACCEPTED, REJECTED, SKIPPED, with_outcome
from firstrung.sinks import files
from firstrung.sinks.tables import move_files, replace_table, write_once, write_table
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.schemas import POSTINGS
from firstrung.sources.tables import stream_table
from firstrung.streaming.runner import AVAILABLE_NOW, Pace, run_stream

STREAM_NAME = "streamed_postings"
_OUTCOMES = (ACCEPTED, REJECTED, SKIPPED)
_LOG_SCHEMA = "file_name string, accepted bigint, rejected bigint, skipped bigint, newest_posted_date date"


def stream_ingest_postings(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest posting records exactly once as they land, and return the load log per file.

    Accepted records are appended to the raw table that the staging layer reads, and rejected ones
    to its quarantine table. Records already loaded by `ingest_postings` are logged but not
    appended again.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    records = stream_table(spark, source_dir, "postings_csv", pace.max_files_per_batch)
    for report_name in (STREAM_NAME, LOADED_LAKE_FILES):
        files.make_folder(spark, warehouse.report(report_name))
    records_with_lineage = records.withColumn("lake_file", lake_file_metadata())
    run_stream(
        records_with_lineage,
        partial(_load_batch, warehouse),
        f"{warehouse.state(STREAM_NAME)}/progress",
        pace,
    )

    load_log = spark.read.schema(_LOG_SCHEMA).parquet(warehouse.report(STREAM_NAME))
    return load_log.groupBy("file_name").agg(
        *(F.sum(outcome).alias(outcome) for outcome in _OUTCOMES),
        F.max("newest_posted_date").alias("newest_posted_date"),
    )


def _load_batch(warehouse: Warehouse, records: DataFrame, batch: int) -> None:
    """Parse a micro-batch into a staging directory, then move its files into the target tables.

    A retried batch reuses the staged output and moves only the remaining files. No file is ever
    added twice, which would produce duplicates in downstream streams that read the raw table.
    """
    spark = records.sparkSession
    staging = f"{warehouse.state(STREAM_NAME)}/staging"
    write_once(
        spark,
        staging,
        str(batch),
        partial(_stage_batch, warehouse, records, staging, batch),
    )
    move_files(spark, f"{staging}/place={ACCEPTED}", warehouse.raw("postings"))
    move_files(spark, f"{staging}/place={REJECTED}", warehouse.quarantine("postings"))


def _stage_batch(
    warehouse: Warehouse, records: DataFrame, staging: str, batch: int
) -> None:
    reader = records.sparkSession.read.schema("lake_file string")
    loaded_files = reader.parquet(warehouse.report(LOADED_LAKE_FILES)).withColumn(
        "place", lit(SKIPPED)
    )
    parsed = parse_postings(size_aware_join(records, loaded_files, "lake_file", "left"))
    classified = with_outcome(parsed, POSTINGS.names, kept=["place"])
    routed = classified.withColumn("place", coalesce("place", "outcome"))
    load_log = (
        replace_table(routed, staging, "place")
        .groupBy("file_name")
        .agg(
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in _OUTCOMES
            ),
            F.max(date_of_millis("original_listed_time")).alias("newest_posted_date"),
        )
    )
    write_table(load_log, f"{warehouse.report(STREAM_NAME)}/batch={batch}")
