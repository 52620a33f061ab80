"""Queries for the dashboard's four charts and its date filter.

Each chart is computed from a single mart. `stored_tiles` computes all charts from an existing
warehouse, while each `tile_` job computes one chart directly from the raw postings.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from firstrung.functions.numbers import percent, ratio, rounded_percent, sum_or_zero
from firstrung.functions.posting_terms import ENTRY, MID, SENIOR, has_seniority
from firstrung.operators.ranking import rank_top_n, total_over
from firstrung.plans.warehouse import marts
from firstrung.plans.warehouse.unified import (
    read_eligible_postings,
    read_known_seniority_postings,
)
from firstrung.sinks.warehouse import Warehouse

MAX_BARS = 20
COUNT_COLUMNS = {ENTRY: "entry_count", MID: "mid_count", SENIOR: "senior_count"}


def tile_daily_by_seniority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count daily tech postings by seniority and compute each day's mid-to-entry ratio."""
    return daily_by_seniority(_read_postings_as_counts(spark, source_dir))


def tile_seniority_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute tech posting shares by seniority; 'Entry Level' is the share open to newcomers."""
    return seniority_share(_read_postings_as_counts(spark, source_dir))


def tile_top_ghost_companies(
    spark: SparkSession, source_dir: str, bars: int = MAX_BARS
) -> DataFrame:
    """Rank the top companies by ghost posting rate."""
    ghost_mart = marts.ghost_postings(read_eligible_postings(spark, source_dir))
    return top_ghost_companies(ghost_mart, bars)


def tile_top_entry_competition(
    spark: SparkSession, source_dir: str, bars: int = MAX_BARS
) -> DataFrame:
    """Rank the top companies by average applicants per entry-level tech posting."""
    entry_mart = marts.entry_competition(
        read_eligible_postings(spark, source_dir, ENTRY)
    )
    return top_entry_competition(entry_mart, bars)


def trends_date_range(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_date: date = date(2024, 3, 1),
    last_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Write the trends mart and summarize it over the dashboard's inclusive date range."""
    trends = marts.mart_seniority_trends(spark, source_dir, warehouse_dir)
    return date_range_summary(
        trends.filter(col("posted_date").between(first_date, last_date))
    )


def stored_tiles(
    spark: SparkSession,
    warehouse_dir: str,
    first_date: date = date.min,
    last_date: date = date.max,
) -> dict[str, DataFrame]:
    """Build all tiles from the stored marts. The date filter does not apply to company charts."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    in_range = col("posted_date").between(str(first_date), str(last_date))
    trends = marts.SENIORITY_TRENDS.read(spark, warehouse).filter(in_range)
    return {
        "daily_by_seniority": daily_by_seniority(trends),
        "seniority_share": seniority_share(trends),
        "date_range_summary": date_range_summary(trends),
        "top_ghost_companies": top_ghost_companies(
            marts.GHOST_POSTINGS.read(spark, warehouse)
        ),
        "top_entry_competition": top_entry_competition(
            marts.ENTRY_COMPETITION.read(spark, warehouse)
        ),
    }


def daily_by_seniority(trends: DataFrame) -> DataFrame:
    """Build the line chart data: one row per posted date, with counts by seniority and a total."""
    count_exprs = [
        sum_or_zero("job_count", where=has_seniority(seniority)).alias(name)
        for seniority, name in COUNT_COLUMNS.items()
    ]
    daily = trends.groupBy("posted_date").agg(
        *count_exprs, F.sum("job_count").alias("job_count")
    )
    return daily.withColumn("mid_to_entry", ratio("mid_count", "entry_count"))


def seniority_share(trends: DataFrame) -> DataFrame:
    """Compute the donut chart's shares from counts rather than the mart's rounded daily shares."""
    return (
        trends.groupBy("seniority_category")
        .agg(F.sum("job_count").alias("job_count"))
        .withColumn("all_jobs", total_over("job_count"))
        .withColumn("share_pct", rounded_percent("job_count", "all_jobs"))
        .drop("all_jobs")
    )


def top_ghost_companies(ghost_mart: DataFrame, bars: int = MAX_BARS) -> DataFrame:
    """Rank companies for the ghost rate bar chart, breaking ties by descending posting count."""
    columns = [
        "company_name",
        "total_tech_postings",
        "ghost_posting_count",
        "ghost_pct",
    ]
    order = [
        desc("ghost_pct"),
        desc("total_tech_postings"),
        asc_nulls_last("company_name"),
    ]
    return rank_top_n(ghost_mart.select(*columns), order, bars)


def top_entry_competition(entry_mart: DataFrame, bars: int = MAX_BARS) -> DataFrame:
    """Rank companies by average applicants for the entry-level competition bar chart."""
    columns = ["company_name", "entry_level_postings", "avg_applicants"]
    order = [desc("avg_applicants"), asc_nulls_last("company_name")]
    return rank_top_n(entry_mart.select(*columns), order, bars)


def date_range_summary(trends_in_range: DataFrame) -> DataFrame:
    """Summarize postings by seniority for a date range of the trends mart.

    The grand total is stored on every mart row, so computing `pct_of_total` does not require
    scanning partitions outside the range.
    """
    return (
        trends_in_range.groupBy("seniority_category")
        .agg(
            F.sum("job_count").alias("job_count"),
            count("*").alias("active_days"),
            F.max("total_tech_jobs").alias("total_tech_jobs"),
        )
        .withColumn("pct_of_range", percent("job_count", total_over("job_count")))
        .withColumn("pct_of_total", percent("job_count", "total_tech_jobs"))
        .drop("total_tech_jobs")
    )


def _read_postings_as_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the trends mart's input postings, each with a `job_count` of 1."""
    postings = read_known_seniority_postings(spark, source_dir)
    return postings.select(*marts.DAILY_KEYS, lit(1).alias("job_count"))
