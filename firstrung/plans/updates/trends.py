"""Keeping the stored daily seniority counts current."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from firstrung.functions.numbers import sum_or_zero
from firstrung.functions.title_rule import TitleRule
from firstrung.operators.bounded import collect_at_most
from firstrung.operators.concurrency import run_concurrently
from firstrung.operators.joins import lookup_join
from firstrung.operators.ranking import deduplicate_by_key
from firstrung.plans.warehouse.marts import DAILY_KEYS, daily_counts
from firstrung.plans.warehouse.unified import tech_postings
from firstrung.sinks.scratch import materialize
from firstrung.sinks.tables import (
    cluster_rows,
    read_stored_table,
    replace_partitions,
    write_once,
    write_table,
)
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.schemas import VERSION_ORDER
from firstrung.sources.tables import read_table, read_title_rule, get_source_version

# More than the years 1 to 9999 have days.
_MAX_DATES = 3_660_000
# The raw columns that decide whether and where a posting is counted.
_TREND_INPUT_COLUMNS = (
    "job_id",
    "title",
    "formatted_experience_level",
    "original_listed_time",
)


def refresh_trends_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bring the stored daily seniority counts up to date, rewriting only the dates that change.

    The counts of `postings` are kept as a baseline until those or the title rule change. A refresh
    classifies only the updated jobs: their old rows are subtracted and their latest versions added.
    It rewrites the dates on which the table differs from that result, so a second run changes
    nothing and a stopped one is mended by the next. Returns the counts before and after.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    rule = read_title_rule(spark, source_dir)
    postings = read_table(spark, source_dir, "postings")
    updates = read_table(spark, source_dir, "posting_updates")
    load = get_source_version(spark, source_dir, "postings", "title_rules")
    path = warehouse.live("daily_counts")
    baseline_path = warehouse.state("daily_counts")
    counts = daily_counts(tech_postings(postings, rule))

    def store_baseline() -> DataFrame:
        write_once(
            spark, baseline_path, load, partial(write_table, counts, baseline_path)
        )
        stored = read_stored_table(spark, baseline_path, counts.schema)
        write_once(
            spark,
            path,
            load,
            partial(write_table, _partition_by_date(stored), path, "posted_date"),
        )
        return stored

    count_changes = partial(_compute_count_deltas, postings, updates, rule)
    baseline, changes = run_concurrently(spark, store_baseline, count_changes)
    refresh = materialize(
        _compare_daily_counts(baseline, baseline.unionByName(changes))
    )
    _overwrite_changed_partitions(
        path,
        _compare_daily_counts(read_stored_table(spark, path, counts.schema), refresh),
    )
    return refresh


def _compute_count_deltas(
    postings: DataFrame, updates: DataFrame, rule: TitleRule
) -> DataFrame:
    """Signed daily counts: minus the updated jobs' old rows, plus their latest versions."""
    latest = deduplicate_by_key(
        updates.select(*_TREND_INPUT_COLUMNS, *VERSION_ORDER), ["job_id"], VERSION_ORDER
    )
    updated_jobs = updates.select("job_id").distinct()
    superseded = lookup_join(postings, updated_jobs, "job_id", "left_semi")
    signed = superseded.withColumn("sign", lit(-1)).unionByName(
        latest.withColumn("sign", lit(1)), allowMissingColumns=True
    )
    tech = tech_postings(signed, rule, keep=["sign"])
    return materialize(daily_counts(tech, count=F.sum("sign")))


def _compare_daily_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two sets of daily counts side by side, with 0 for a row that one of them lacks."""
    both = before.select(
        *DAILY_KEYS, col("job_count").alias("previous_count")
    ).unionByName(after.select(*DAILY_KEYS, "job_count"), allowMissingColumns=True)
    differs = col("previous_count") != col("job_count")
    return (
        both.groupBy(*DAILY_KEYS)
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("previous_count", "job_count"))
        )
        .withColumn(
            "date_changed", F.max(differs).over(Window.partitionBy("posted_date"))
        )
    )


def _overwrite_changed_partitions(path: str, comparison: DataFrame) -> None:
    changed = materialize(
        comparison.filter("date_changed").select(*DAILY_KEYS, "job_count")
    )
    totals = changed.groupBy("posted_date").agg(F.sum("job_count"))
    job_counts = dict(collect_at_most(totals, _MAX_DATES, "dates"))
    if job_counts:
        emptied = [day for day, job_count in job_counts.items() if not job_count]
        rows = _partition_by_date(changed.filter(col("job_count") > 0))
        replace_partitions(rows, path, "posted_date", emptied)


def _partition_by_date(counts: DataFrame) -> DataFrame:
    return cluster_rows(counts, ["seniority_category"], "posted_date")
