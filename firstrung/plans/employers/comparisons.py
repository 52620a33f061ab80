"""Employer rankings and comparisons.

The number of employers grows with the data, so these jobs avoid single-partition sorts of them.
Ranks and percentiles are derived from a small histogram of the metric instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from firstrung.functions.numbers import (
    exact_sum,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
)
from firstrung.functions.posting_terms import (
    ENTRY,
    is_entry_level,
    is_ghost,
    is_reportable,
    required_years,
)
from firstrung.operators.ranking import total_over, value_rank_counts
from firstrung.plans.warehouse.unified import (
    read_eligible_postings,
    read_known_seniority_postings,
    read_tech_postings,
)
from firstrung.sinks.scratch import materialize
from firstrung.sources.tables import read_table

TOP_LOCATION_COUNT = 25
TOP_EMPLOYER_COUNT = 10
# An entry-level role that requires at least this many years is effectively closed to newcomers.
INFLATED_EXPERIENCE_YEARS = 3


def entry_top_employers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 25 companies by entry-level tech posting count, including ties."""
    company_stats = materialize(
        read_tech_postings(spark, source_dir)
        .groupBy("company_name")
        .agg(
            count_if(is_entry_level()).alias("entry_postings"),
            count("*").alias("tech_postings"),
        )
        .filter(col("entry_postings") > 0)
    )
    market_total = total_over(col("entry_postings") * col("tied"))
    ranks = value_rank_counts(company_stats, "entry_postings").select(
        "entry_postings",
        (col("above") + 1).alias("place"),
        percent("entry_postings", market_total).alias("market_pct"),
    )
    top_ranks = broadcast(ranks.filter(col("place") <= TOP_LOCATION_COUNT))
    return company_stats.join(top_ranks, "entry_postings").select(
        "company_name",
        col("place").cast("int"),
        "entry_postings",
        "tech_postings",
        "market_pct",
    )


def company_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each company's ghost posting and entry-level metrics, with its ghost rate percentile.

    The percentile is the share of companies with a strictly lower ghost rate.
    """
    n_postings = count("*")
    n_entry = count_if(is_entry_level())
    entry_avg = rounded_ratio(
        exact_sum(when(is_entry_level(), col("applicant_count"))), n_entry
    )
    company_stats = materialize(
        read_eligible_postings(spark, source_dir)
        .groupBy("company_name")
        .agg(
            n_postings.alias("total_tech_postings"),
            rounded_percent(count_if(is_ghost()), n_postings).alias("ghost_pct"),
            when(is_reportable(n_entry), n_entry).alias("entry_level_postings"),
            when(is_reportable(n_entry), entry_avg).alias("entry_avg_applicants"),
        )
        .filter(is_reportable("total_tech_postings"))
    )
    # Safe to broadcast: a percentage rounded to one decimal has at most 1,001 distinct values.
    percentiles = value_rank_counts(company_stats, "ghost_pct").select(
        "ghost_pct", percent("below", total_over("tied")).alias("ghost_percentile")
    )
    scorecard = company_stats.join(broadcast(percentiles), "ghost_pct")
    return scorecard.select(*company_stats.columns, "ghost_percentile")


def applicant_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure applicant concentration across employers (top-10 share and Gini) by seniority.

    The Gini coefficient is computed without a self-join: in the sum of pairwise differences, each
    company's total is added once per company below it and subtracted once per company above it.
    """
    company_totals = (
        read_eligible_postings(spark, source_dir)
        .filter(col("applicant_count") >= 0)
        .groupBy("seniority_category", "company_name")
        .agg(exact_sum("applicant_count").alias("total"))
    )
    total, tied, below, above = map(col, ("total", "tied", "below", "above"))
    count_in_top_n = least(tied, greatest(TOP_EMPLOYER_COUNT - above, lit(0)))
    total_applicants = F.sum(total * tied)
    pairwise_diff_sum = F.sum(total * tied * (below - above))
    return (
        value_rank_counts(company_totals, "total", "seniority_category")
        .groupBy("seniority_category")
        .agg(
            F.sum(tied).alias("companies"),
            total_applicants.try_cast("bigint").alias("applicants"),
            percent(F.sum(total * count_in_top_n), total_applicants).alias("top10_pct"),
            ratio(pairwise_diff_sum, total_applicants * F.sum(tied)).alias("gini"),
        )
    )


def competition_by_company_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare average entry-level applicant counts and ghost posting rates by company size.

    Postings are pre-aggregated by company id, so the join to the companies table is one-to-one.
    Employers missing from that table are grouped under a null size.
    """
    entry_applicants = when(is_entry_level(), col("applicant_count"))
    company_stats = (
        read_tech_postings(spark, source_dir)
        .groupBy("company_id")
        .agg(
            count("*").alias("jobs"),
            count("applicant_count").alias("eligible"),
            count_if(is_ghost()).alias("ghosts"),
            count_if(is_entry_level()).alias("entry"),
            count(entry_applicants).alias("entry_eligible"),
            exact_sum(entry_applicants).alias("entry_applicants"),
        )
    )
    return (
        company_stats.join(
            read_table(spark, source_dir, "companies"), "company_id", "left"
        )
        .groupBy("company_size")
        .agg(
            F.sum("jobs").alias("job_count"),
            count("company_id").alias("employers"),
            F.sum("entry").alias("entry_count"),
            ratio(F.sum("entry_applicants"), F.sum("entry_eligible")).alias(
                "entry_avg_applicants"
            ),
            percent(F.sum("ghosts"), F.sum("eligible")).alias("ghost_pct"),
        )
    )


def experience_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each company's entry-level tech postings that require 3+ years of experience.

    A posting's requirement is the maximum number of years mentioned anywhere in its description.
    """
    n_stated = count("years")
    n_inflated = count_if(col("years") >= INFLATED_EXPERIENCE_YEARS)
    return (
        read_known_seniority_postings(spark, source_dir, ENTRY)
        .select("company_name", required_years().alias("years"))
        .groupBy("company_name")
        .agg(
            count("*").alias("entry_postings"),
            n_stated.alias("stating_years"),
            n_inflated.alias("inflated"),
            percent(n_inflated, n_stated).alias("inflated_pct"),
            avg("years").alias("avg_required_years"),
        )
        .filter(is_reportable("entry_postings"))
    )
