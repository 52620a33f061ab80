"""The three marts, each answering one question about the tech job market.

    seniority_trends     What share of postings is entry-level, by day?
    ghost_postings       Which companies advertise roles that they may never fill?
    entry_competition    Which companies get the most applicants per entry-level posting?

Each takes one scan and one aggregation. Partial aggregation before the shuffle prevents skew: an
employer with a third of all postings still shuffles only one row per task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, year
from pyspark.sql.types import StructType

from firstrung.functions.numbers import exact_sum, rounded_percent, rounded_ratio
from firstrung.functions.posting_terms import (
    ENTRY,
    has_applicant_count,
    has_known_seniority,
    is_entry_level,
    is_ghost,
    is_reportable,
)
from firstrung.operators.ranking import total_over
from firstrung.plans.warehouse.staging import DATA_SOURCE
from firstrung.plans.warehouse.unified import (
    read_eligible_postings,
    read_known_seniority_postings,
)
from firstrung.sinks.tables import cluster_rows, read_stored_table, write_table
from firstrung.sinks.warehouse import Warehouse

DAILY_KEYS = ("posted_date", "seniority_category")
# The columns of the tech postings that the marts read.
MART_INPUT_COLUMNS = (
    *DAILY_KEYS,
    "company_name",
    "applicant_count",
    "days_listed",
    "is_remote",
)


def mart_seniority_trends(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily tech posting counts by seniority, each with its share of the grand total."""
    tech_df = read_known_seniority_postings(spark, source_dir)
    return SENIORITY_TRENDS.store(tech_df, Warehouse.at(spark, warehouse_dir))


def mart_ghost_postings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each company's rate of suspected ghost postings (tech postings with 50+ applicants)."""
    tech_df = read_eligible_postings(spark, source_dir)
    return GHOST_POSTINGS.store(tech_df, Warehouse.at(spark, warehouse_dir))


def mart_entry_competition(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write entry-level tech posting metrics by company: applicants, duration and remote split."""
    tech_df = read_eligible_postings(spark, source_dir, ENTRY)
    return ENTRY_COMPETITION.store(tech_df, Warehouse.at(spark, warehouse_dir))


def daily_counts(tech: DataFrame, count: Column | None = None) -> DataFrame:
    """Compute `job_count` per posted date and known seniority.

    `count` is an optional aggregate expression to use instead of the row count.
    """
    job_count = F.count("*") if count is None else count
    return (
        tech.filter(has_known_seniority())
        .groupBy(*DAILY_KEYS)
        .agg(job_count.alias("job_count"))
    )


def seniority_trends(tech: DataFrame) -> DataFrame:
    """Compute the trends mart. The grand total sums the daily counts to avoid a second scan."""
    daily_df = daily_counts(tech).withColumn("total_tech_jobs", total_over("job_count"))
    return daily_df.select(
        "posted_date",
        year("posted_date").cast("bigint").alias("post_year"),
        "seniority_category",
        lit(DATA_SOURCE).alias("data_source"),
        "job_count",
        "total_tech_jobs",
        rounded_percent("job_count", "total_tech_jobs", decimals=4).alias(
            "pct_of_total"
        ),
    )


def count_ghosts_by_company(tech: DataFrame) -> DataFrame:
    """Count `eligible` postings and `ghosts` per company, even below the mart's minimum count."""
    by_company = tech.filter(has_applicant_count()).groupBy("company_name")
    return by_company.agg(
        F.count("*").alias("eligible"), count_if(is_ghost()).alias("ghosts")
    )


def ghost_postings(tech: DataFrame) -> DataFrame:
    """Compute the ghost postings mart.

    Postings of unknown seniority are included, and listing duration is not a criterion.
    """
    posting_count = F.count("*")
    ghost_count = count_if(is_ghost())
    return (
        tech.filter(has_applicant_count())
        .groupBy("company_name")
        .agg(
            posting_count.alias("total_tech_postings"),
            ghost_count.alias("ghost_posting_count"),
            rounded_percent(ghost_count, posting_count).alias("ghost_pct"),
            *_rounded_means(),
        )
        .filter(is_reportable("total_tech_postings"))
    )


def entry_competition(tech: DataFrame) -> DataFrame:
    """Compute the entry-level competition mart. Postings not flagged as remote count as onsite."""
    posting_count = F.count("*")
    remote_count = count_if("is_remote")
    return (
        tech.filter(is_entry_level() & has_applicant_count())
        .groupBy("company_name")
        .agg(
            posting_count.alias("entry_level_postings"),
            *_rounded_means(),
            remote_count.alias("remote_count"),
            (posting_count - remote_count).alias("onsite_count"),
            rounded_percent(remote_count, posting_count).alias("remote_pct"),
        )
        .filter(is_reportable("entry_level_postings"))
    )


def _rounded_means() -> tuple[Column, Column]:
    return (
        rounded_ratio(exact_sum("applicant_count"), F.count("*")).alias(
            "avg_applicants"
        ),
        rounded_ratio(F.sum("days_listed"), F.count("days_listed")).alias(
            "avg_days_listed"
        ),
    )


@dataclass(frozen=True)
class Mart:
    """A mart definition: its transformation of tech postings, schema and storage layout."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    columns: str
    count_column: str
    pct_column: str
    cluster_by: tuple[str, ...]
    partition_by: str | None = None

    @property
    def model(self) -> str:
        """The model name used in SQL queries and the build report."""
        return f"mart_{self.name}"

    def store(self, tech: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Compute the mart, overwrite it in the warehouse and read it back."""
        clustered_df = cluster_rows(
            self.compute(tech), self.cluster_by, self.partition_by
        )
        write_table(clustered_df, warehouse.mart(self.name), self.partition_by)
        return self.read(tech.sparkSession, warehouse)

    def read(self, spark: SparkSession, warehouse: Warehouse) -> DataFrame:
        """Read the mart from the warehouse."""
        return read_stored_table(
            spark, warehouse.mart(self.name), StructType.fromDDL(self.columns)
        )


SENIORITY_TRENDS = Mart(
    name="seniority_trends",
    compute=seniority_trends,
    columns="""
        posted_date date, post_year bigint, seniority_category string, data_source string,
        job_count bigint, total_tech_jobs bigint, pct_of_total double
    """,
    count_column="job_count",
    pct_column="pct_of_total",
    cluster_by=("seniority_category", "data_source"),
    partition_by="posted_date",
)
GHOST_POSTINGS = Mart(
    name="ghost_postings",
    compute=ghost_postings,
    columns="""
        company_name string, total_tech_postings bigint, ghost_posting_count bigint,
        ghost_pct double, avg_applicants double, avg_days_listed double
    """,
    count_column="total_tech_postings",
    pct_column="ghost_pct",
    cluster_by=("company_name",),
)
ENTRY_COMPETITION = Mart(
    name="entry_competition",
    compute=entry_competition,
    columns="""
        company_name string, entry_level_postings bigint, avg_applicants double,
        avg_days_listed double, remote_count bigint, onsite_count bigint, remote_pct double
    """,
    count_column="entry_level_postings",
    pct_column="remote_pct",
    cluster_by=("company_name",),
)
MARTS = (SENIORITY_TRENDS, GHOST_POSTINGS, ENTRY_COMPETITION)
