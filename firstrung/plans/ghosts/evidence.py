"""Posting-level ghost flags, threshold sensitivity analysis and repost detection."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    when,
)

from firstrung.functions.dates import days_between
from firstrung.functions.numbers import percent, sum_or_zero
from firstrung.functions.posting_terms import (
    FULL_WINDOW_DAYS,
    GHOST_APPLICANTS,
    is_ghost,
    is_reportable,
)
from firstrung.plans.warehouse.unified import read_eligible_postings, read_tech_postings

ROLE_KEYS = ("company_name", "job_title", "location")


def ghost_flagged_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the mart's ghost rule and a stricter one to each tech posting with an applicant count.

    The stricter rule also requires the posting to have been listed for the full listing window.
    """
    return read_eligible_postings(spark, source_dir).select(
        "job_id",
        "job_title",
        "company_name",
        "location",
        "seniority_category",
        "applicant_count",
        "posted_date",
        "days_listed",
        is_ghost().alias("is_potential_ghost"),
        _is_flagged(GHOST_APPLICANTS, FULL_WINDOW_DAYS).alias("is_full_window_ghost"),
    )


def ghost_threshold_sweep(
    spark: SparkSession,
    source_dir: str,
    min_applicants: Sequence[int] = (10, 25, 50, 100, 200),
    min_days: Sequence[int] = (0, 30, 60),
) -> DataFrame:
    """Compute ghost metrics for each combination of applicant and listing duration thresholds.

    A `min_days` of 0 disables the duration check. Each threshold pair is a column in the same
    aggregation, so the postings are scanned and shuffled only once.
    """
    thresholds = {
        f"flagged_{i}": pair for i, pair in enumerate(product(min_applicants, min_days))
    }
    companies = (
        read_eligible_postings(spark, source_dir)
        .groupBy("company_name")
        .agg(
            count("*").alias("eligible"),
            *(
                count_if(_is_flagged(*pair)).alias(name)
                for name, pair in thresholds.items()
            ),
        )
        .withColumn("in_mart", is_reportable("eligible"))
    )
    eligible = col("eligible")
    in_mart = col("in_mart")

    def build_metrics(flagged: Column, applicants: int, days: int) -> Column:
        return struct(
            lit(applicants).alias("min_applicants"),
            lit(days).alias("min_days"),
            sum_or_zero(flagged).alias("flagged"),
            count_if(in_mart & (flagged > 0)).alias("companies_flagged"),
            count_if(in_mart & (flagged == eligible)).alias("companies_all_flagged"),
        )

    metrics = array(
        *(build_metrics(col(name), *pair) for name, pair in thresholds.items())
    )
    totals = companies.agg(F.sum(eligible).alias("eligible"), metrics.alias("findings"))
    return totals.select(eligible, inline("findings")).select(
        "min_applicants",
        "min_days",
        "flagged",
        percent("flagged", eligible).alias("flagged_pct"),
        "companies_flagged",
        "companies_all_flagged",
    )


def repost_chains(
    spark: SparkSession, source_dir: str, max_gap_days: int = FULL_WINDOW_DAYS
) -> DataFrame:
    """Find tech roles that a company reposts under new job ids.

    A role is identified by company, title and location. Its postings are sessionized into chains,
    with a gap longer than `max_gap_days` starting a new chain. A job id is new to a chain if it has
    no previous posting or that posting predates the chain. This allows pre-aggregating jobs by
    date, so even a high-volume role's window partition holds daily counts, not individual postings.
    """
    daily_jobs = (
        read_tech_postings(spark, source_dir)
        .filter(col("job_id").isNotNull() & (col("company_name") != ""))
        .groupBy(*ROLE_KEYS, "job_id", "posted_date")
        .agg(F.max("applicant_count").alias("applicants"))
    )
    job_window = Window.partitionBy(*ROLE_KEYS, "job_id").orderBy("posted_date")
    daily_role_counts = (
        daily_jobs.withColumn("job_last_posted", lag("posted_date").over(job_window))
        .groupBy(*ROLE_KEYS, "posted_date", "job_last_posted")
        .agg(count("*").alias("jobs"), F.max("applicants").alias("applicants"))
    )

    role_window = Window.partitionBy(*ROLE_KEYS).orderBy("posted_date")
    gap_days = days_between(lag("posted_date").over(role_window), "posted_date")
    is_chain_start = col("gap").isNull() | (col("gap") > max_gap_days)
    chain_start_date = F.max(when(is_chain_start, col("posted_date"))).over(role_window)
    job_last_posted = col("job_last_posted")
    is_new_to_chain = job_last_posted.isNull() | (job_last_posted < col("first_posted"))
    return (
        daily_role_counts.withColumn("gap", gap_days)
        .withColumn("first_posted", chain_start_date)
        .groupBy(*ROLE_KEYS, "first_posted")
        .agg(
            F.max("posted_date").alias("last_posted"),
            sum_or_zero("jobs", where=is_new_to_chain).alias("job_ids"),
            F.max("applicants").alias("max_applicants"),
        )
        .filter(col("job_ids") > 1)
    )


def _is_flagged(min_applicants: int, min_days: int) -> Column:
    has_enough_applicants = col("applicant_count") >= min_applicants
    if not min_days:
        return has_enough_applicants
    return has_enough_applicants & coalesce(col("days_listed") >= min_days, lit(False))
