"""Job market time series.

Each job first aggregates postings by day or duration, so the input to its window functions is
bounded by the number of calendar days, regardless of posting volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    month,
    trunc,
    unix_date,
    when,
    year,
)

from firstrung.functions.numbers import percent
from firstrung.functions.posting_terms import is_entry_level
from firstrung.operators.ranking import running_total, total_over
from firstrung.plans.dashboard.tiles import tile_daily_by_seniority
from firstrung.plans.warehouse.unified import (
    read_known_seniority_postings,
    read_tech_postings,
)

BASELINE_DAYS = 28
# With fewer active days than this, the baseline is too sparse to detect a surge reliably.
MIN_ACTIVE_BASELINE_DAYS = 14
SURGE_FACTOR = 3


def monthly_accessible_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly entry-level share of tech postings and its month-over-month change.

    The change is in percentage points, and is null if the previous calendar month has no postings.
    """
    monthly_stats = (
        read_known_seniority_postings(spark, source_dir)
        .groupBy(trunc("posted_date", "month").alias("post_month"))
        .agg(
            count("*").alias("job_count"),
            count_if(is_entry_level()).alias("entry_count"),
        )
        .withColumn("entry_pct", percent("entry_count", "job_count"))
    )
    month_index = year("post_month") * 12 + month("post_month")
    previous_pct = F.max("entry_pct").over(
        Window.orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_stats.withColumn("change_points", col("entry_pct") - previous_pct)


def hiring_surges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days with at least three times the average daily postings of the previous four weeks.

    Also returns the entry-level share for each day and its baseline. Days without postings count
    as zero in the baseline.
    """
    baseline_window = Window.orderBy(unix_date("posted_date")).rangeBetween(
        -BASELINE_DAYS, -1
    )
    daily_stats = tile_daily_by_seniority(spark, source_dir).withColumns(
        {
            "jobs_before": coalesce(F.sum("job_count").over(baseline_window), lit(0)),
            "entry_before": F.sum("entry_count").over(baseline_window),
            "active_days_before": count("*").over(baseline_window),
        }
    )
    has_baseline = col("active_days_before") >= MIN_ACTIVE_BASELINE_DAYS
    meets_surge_threshold = (
        col("job_count") * BASELINE_DAYS >= col("jobs_before") * SURGE_FACTOR
    )
    return daily_stats.select(
        "posted_date",
        "job_count",
        percent("entry_count", "job_count").alias("entry_pct"),
        (col("jobs_before") / BASELINE_DAYS).alias("baseline"),
        percent("entry_before", "jobs_before").alias("baseline_entry_pct"),
        (has_baseline & meets_surge_threshold).alias("is_surge"),
    )


def open_postings_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count open tech postings by seniority and date.

    A posting is open from its posted date to the day before its expiry. It emits one open and one
    expiry event, and the open count is their net running total, so the cost does not depend on
    listing duration.
    """
    events = (
        read_tech_postings(spark, source_dir)
        .filter(col("days_listed") > 0)
        .unpivot(
            "seniority_category",
            ["posted_date", "expiry_date"],
            "event",
            "activity_date",
        )
    )
    daily_events = events.groupBy("seniority_category", "activity_date").agg(
        count_if(col("event") == "posted_date").alias("opened"),
        count_if(col("event") == "expiry_date").alias("expired"),
    )
    net_change = col("opened") - col("expired")
    return daily_events.withColumn(
        "open_postings",
        running_total(net_change, "activity_date", "seniority_category"),
    )


def listing_duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the tech listing duration distribution by seniority to test the 30-day assumption."""
    duration_counts = (
        read_tech_postings(spark, source_dir)
        .groupBy("seniority_category", "days_listed")
        .agg(count("*").alias("job_count"))
    )
    has_duration = col("days_listed").isNotNull()
    jobs_with_duration = when(has_duration, col("job_count"))
    count_at_least = running_total(
        jobs_with_duration, desc("days_listed"), "seniority_category"
    )
    pct_at_least = percent(
        count_at_least, total_over(jobs_with_duration, "seniority_category")
    )
    return duration_counts.withColumns(
        {
            "pct": percent("job_count", total_over("job_count", "seniority_category")),
            "pct_at_least": when(has_duration, pct_at_least),
        }
    )
