"""Dashboard KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from firstrung.functions.numbers import (
    exact_sum,
    ratio,
    rounded_percent,
    rounded_ratio,
    sum_or_zero,
    whole_number,
)
from firstrung.functions.posting_terms import (
    GHOST_APPLICANTS,
    has_applicant_count,
    has_known_seniority,
    is_entry_level,
    is_reportable,
    seniority_of,
)
from firstrung.functions.title_rule import with_lowered_title
from firstrung.operators.ranking import total_over
from firstrung.plans.dashboard.tiles import tile_daily_by_seniority
from firstrung.plans.warehouse.marts import count_ghosts_by_company
from firstrung.plans.warehouse.staging import is_stageable
from firstrung.plans.warehouse.unified import (
    is_dated_posting,
    is_tech_posting,
    read_eligible_postings,
)
from firstrung.sources.tables import read_table, read_title_rule


def kpi_surge_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the mid-to-entry ratio on the peak posting day with that of all other days.

    Similar ratios mean that a hiring surge does not favor entry-level applicants. If several days
    tie for the peak, the earliest is returned.
    """
    other_mid = total_over("mid_count") - col("mid_count")
    other_entry = total_over("entry_count") - col("entry_count")
    daily_stats = tile_daily_by_seniority(spark, source_dir).select(
        "posted_date",
        "job_count",
        "entry_count",
        "mid_count",
        "mid_to_entry",
        ratio(other_mid, other_entry).alias("other_days_mid_to_entry"),
    )
    return daily_stats.orderBy(desc("job_count"), "posted_date").limit(1)


def kpi_ghost_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the overall ghost posting rate and the company mart's coverage.

    The mart excludes companies with a single posting, so its rows do not sum to the overall totals.
    """
    in_mart = is_reportable("eligible")
    return count_ghosts_by_company(read_eligible_postings(spark, source_dir)).agg(
        sum_or_zero("eligible").alias("eligible_postings"),
        sum_or_zero("ghosts").alias("ghost_postings"),
        rounded_percent(F.sum("ghosts"), F.sum("eligible")).alias("ghost_pct"),
        sum_or_zero("eligible", where=in_mart).alias("eligible_in_mart"),
        sum_or_zero("ghosts", where=in_mart).alias("ghosts_in_mart"),
    )


def kpi_full_ghost_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """List companies whose tech postings with applicant counts are all suspected ghost postings."""
    company_stats = (
        read_eligible_postings(spark, source_dir)
        .groupBy("company_name")
        .agg(
            count("*").alias("total_tech_postings"),
            F.min("applicant_count").alias("min_applicants"),
            rounded_ratio(exact_sum("applicant_count"), count("*")).alias(
                "avg_applicants"
            ),
        )
    )
    all_are_ghosts = col("min_applicants") >= GHOST_APPLICANTS
    return company_stats.filter(is_reportable("total_tech_postings") & all_are_ghosts)


def kpi_posting_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the raw postings that pass each filter upstream of the marts, in a single scan."""
    rule = read_title_rule(spark, source_dir)
    postings = with_lowered_title(read_table(spark, source_dir, "postings")).select(
        is_stageable().alias("staged"),
        is_dated_posting().alias("dated"),
        is_tech_posting(rule).alias("tech"),
        seniority_of("formatted_experience_level").alias("seniority_category"),
        whole_number("applies").alias("applicant_count"),
    )
    is_tech = col("tech")
    return postings.agg(
        count("*").alias("raw_rows"),
        count_if("staged").alias("staged"),
        count_if("dated").alias("dated"),
        count_if(is_tech).alias("tech"),
        count_if(is_tech & has_known_seniority()).alias("tech_known"),
        count_if(is_tech & has_applicant_count()).alias("tech_with_applicants"),
        count_if(is_tech & has_applicant_count() & is_entry_level()).alias(
            "entry_with_applicants"
        ),
    )
