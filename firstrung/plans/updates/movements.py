"""Changes in tech postings between their first and latest versions.

Both versions are computed with min/max aggregates, so a job's full history is never collected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_micros

from firstrung.functions.dates import MICROS_PER_DAY
from firstrung.functions.numbers import exact_sum, percent, ratio
from firstrung.functions.posting_terms import GHOST_APPLICANTS, has_applicant_count
from firstrung.operators.ranking import total_over
from firstrung.plans.warehouse.unified import tech_postings
from firstrung.sources.schemas import VERSION_ORDER
from firstrung.sources.tables import read_table, read_title_rule


def applicant_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute applicant growth for tech postings by seniority, which a snapshot cannot show.

    Includes jobs with applicant counts at two different timestamps, grouped by their latest
    seniority. `applicants_per_day` is the total applicant gain divided by the total days observed.
    """
    updates = _read_tech_updates(spark, source_dir).filter(has_applicant_count())
    jobs = _get_first_and_latest_versions(
        updates, "seniority_category", "applicant_count"
    )
    first_count = col("first.applicant_count")
    latest_count = col("latest.applicant_count")
    elapsed_micros = unix_micros("latest.seen_at") - unix_micros("first.seen_at")
    elapsed_days = elapsed_micros / MICROS_PER_DAY
    crossed_ghost_threshold = (first_count < GHOST_APPLICANTS) & (
        latest_count >= GHOST_APPLICANTS
    )
    applicant_delta = exact_sum(latest_count) - exact_sum(first_count)
    return (
        jobs.filter(elapsed_days > 0)
        .groupBy("latest.seniority_category")
        .agg(
            count("*").alias("jobs"),
            count_if(crossed_ghost_threshold).alias("turned_ghost"),
            ratio(applicant_delta, F.sum(elapsed_days)).alias("applicants_per_day"),
        )
    )


def seniority_relabelling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count tech jobs by first and latest seniority to detect relabelled entry-level roles.

    `pct_of_first` is relative to all jobs with the same initial seniority and more than one version.
    """
    jobs = _get_first_and_latest_versions(
        _read_tech_updates(spark, source_dir), "seniority_category"
    )
    return (
        jobs.filter(col("first.update_id") != col("latest.update_id"))
        .groupBy(
            col("first.seniority_category").alias("first_seniority"),
            col("latest.seniority_category").alias("latest_seniority"),
        )
        .agg(count("*").alias("jobs"))
        .withColumn(
            "pct_of_first", percent("jobs", total_over("jobs", "first_seniority"))
        )
    )


def _read_tech_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    updates = read_table(spark, source_dir, "posting_updates")
    return tech_postings(
        updates, read_title_rule(spark, source_dir), keep=VERSION_ORDER
    )


def _get_first_and_latest_versions(updates: DataFrame, *columns: str) -> DataFrame:
    version = struct(*VERSION_ORDER, *columns)
    return updates.groupBy("job_id").agg(
        F.min(version).alias("first"), F.max(version).alias("latest")
    )
