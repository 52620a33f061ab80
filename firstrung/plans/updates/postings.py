"""Upserts and change history for raw postings."""

from pyspark.sql import DataFrame, SparkSession

from firstrung.functions.dates import date_of_millis
from firstrung.functions.numbers import whole_number
from firstrung.operators.merge import merge_versions
from firstrung.operators.periods import build_validity_periods
from firstrung.sinks.buckets import BucketedTable
from firstrung.sinks.tables import replace_table
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.schemas import POSTINGS, VERSION_ORDER
from firstrung.sources.tables import read_table

TRACKED_COLUMNS = ("title", "formatted_experience_level", "company_name", "expiry_date")


def upsert_postings(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Upsert updates into the stored postings and return the merged table.

    All rows of an updated job are replaced by its latest version; other jobs have a null `update_id`.
    The table is created from `postings` only if it does not exist, or on `reset`, which discards
    previously merged updates. A merge rewrites only the buckets that contain changed jobs.
    """
    updates = read_table(spark, source_dir, "posting_updates").drop("arrived_at")
    path = Warehouse.at(spark, warehouse_dir).live("postings")
    table = BucketedTable(spark, path, updates.schema, "job_id")
    if reset or not table.exists():
        postings = read_table(spark, source_dir, "postings")
        table.create(updates.limit(0).unionByName(postings, allowMissingColumns=True))

    merge_versions(table, updates, VERSION_ORDER)
    return table.read().select(*POSTINGS.names, "update_id")


def posting_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each posting's title, experience level, employer and expiry.

    The history exposes relabelled and extended listings. Each row is a validity period in which all
    four columns are unchanged, with the period's latest applicant count. When updates share a
    timestamp, the last one is used.
    """
    updates = (
        read_table(spark, source_dir, "posting_updates")
        .withColumn("expiry_date", date_of_millis("expiry"))
        .withColumn("applicant_count", whole_number("applies"))
        .select("job_id", *VERSION_ORDER, *TRACKED_COLUMNS, "applicant_count")
    )
    history = build_validity_periods(
        updates, "job_id", VERSION_ORDER, TRACKED_COLUMNS, ["applicant_count"]
    )
    return replace_table(
        history, Warehouse.at(spark, warehouse_dir).mart("posting_history")
    )
