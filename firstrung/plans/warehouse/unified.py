"""The unified postings model and the subsets that feed every mart and report.

dated       staged postings that have a posted date
tech        dated postings with a tech title
known       tech postings whose level maps to a seniority
eligible    tech postings whose applicant count is known
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
)

from firstrung.functions.dates import days_between, is_valid_epoch_millis
from firstrung.functions.posting_terms import (
    KNOWN_SENIORITIES,
    LEVELS_BY_SENIORITY,
    has_applicant_count,
)
from firstrung.functions.title_rule import TitleRule
from firstrung.operators.joins import lookup_join
from firstrung.plans.warehouse.staging import (
    clean_postings,
    is_stageable,
    stage_job_skills,
)
from firstrung.sources.tables import read_table, read_title_rule


def jobs_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every dated, cleaned posting with its skill count and listing duration."""
    raw_df = read_table(spark, source_dir, "postings")
    rule = read_title_rule(spark, source_dir)
    return build_unified_postings(raw_df, rule, stage_job_skills(spark, source_dir))


def jobs_with_skills_and_industries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every dated posting with sorted arrays of its distinct skills and industries.

    Both mapping tables are first aggregated to one row per job, so postings are shuffled at most
    once. Each task deduplicates codes before the shuffle, which bounds a job's arrays by the number
    of distinct codes.
    """
    skills_df = read_table(spark, source_dir, "job_skills")
    industries_df = read_table(spark, source_dir, "job_industries")
    job_codes_df = (
        skills_df.unionByName(industries_df, allowMissingColumns=True)
        .groupBy("job_id")
        .agg(
            sort_array(collect_set("skill_abr")).alias("skills"),
            sort_array(collect_set("industry_id")).alias("industries"),
        )
    )
    raw_df = read_table(spark, source_dir, "postings")
    postings_df = build_dated_postings(
        raw_df, read_title_rule(spark, source_dir)
    ).select("job_id", "company_name", "job_title", "posted_date", "is_tech_role")
    return lookup_join(postings_df, job_codes_df, "job_id").withColumns(
        {name: coalesce(name, array()) for name in ("skills", "industries")}
    )


def build_unified_postings(
    raw_df: DataFrame, rule: TitleRule, staged_skills_df: DataFrame
) -> DataFrame:
    """Return dated postings with their skill row counts, aggregated before the join."""
    dated_df = build_dated_postings(raw_df, rule)
    skill_counts_df = staged_skills_df.groupBy("job_id").agg(
        count("*").alias("skill_count")
    )
    return lookup_join(dated_df, skill_counts_df, "job_id").select(
        *dated_df.drop("days_listed").columns,
        coalesce("skill_count", lit(0)).alias("skill_count"),
        "days_listed",
    )


def build_dated_postings(
    raw_df: DataFrame, rule: TitleRule, keep: Sequence[str] = ()
) -> DataFrame:
    """Return unified postings without the skill count, which needs a join and no mart uses.

    `days_listed` is measured to the expiry date rather than today, so results are reproducible.
    """
    staged_df = clean_postings(
        raw_df.filter(is_valid_epoch_millis("original_listed_time")), rule, keep
    )
    return staged_df.withColumn(
        "days_listed", days_between("posted_date", "expiry_date")
    )


def tech_postings(
    raw_df: DataFrame, rule: TitleRule, keep: Sequence[str] = ()
) -> DataFrame:
    """Return dated postings that the title rule classifies as tech."""
    return build_dated_postings(raw_df, rule, keep).filter("is_tech_role")


def is_dated_posting() -> Column:
    """Return whether a raw posting is in the dated subset, for jobs that also need other rows."""
    return is_stageable() & is_valid_epoch_millis("original_listed_time")


def is_tech_posting(rule: TitleRule) -> Column:
    """Return whether a raw posting is in the tech subset. Apply `with_lowered_title` first."""
    return is_dated_posting() & rule.is_tech()


def read_dated_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the dated postings from a source directory."""
    return build_dated_postings(
        read_table(spark, source_dir, "postings"), read_title_rule(spark, source_dir)
    )


def read_tech_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the tech postings from a source directory."""
    return read_dated_postings(spark, source_dir).filter("is_tech_role")


def read_eligible_postings(
    spark: SparkSession, source_dir: str, *seniorities: str
) -> DataFrame:
    """Read tech postings with a known applicant count, optionally filtered to `seniorities`."""
    has_count = col("applies").isNotNull()
    return _read_filtered_postings(spark, source_dir, has_count, seniorities).filter(
        has_applicant_count()
    )


def read_known_seniority_postings(
    spark: SparkSession, source_dir: str, *seniorities: str
) -> DataFrame:
    """Read tech postings with the given seniorities, defaulting to all known seniorities."""
    return _read_filtered_postings(
        spark, source_dir, lit(True), seniorities or KNOWN_SENIORITIES
    )


def _read_filtered_postings(
    spark: SparkSession, source_dir: str, predicate: Column, seniorities: Sequence[str]
) -> DataFrame:
    """Read tech postings, filtering on raw columns to allow predicate pushdown.

    Filters on derived columns cannot be pushed down to Parquet.
    """
    raw_df = read_table(spark, source_dir, "postings").filter(predicate)
    if seniorities:
        levels = [
            level
            for seniority in seniorities
            for level in LEVELS_BY_SENIORITY[seniority]
        ]
        raw_df = raw_df.filter(col("formatted_experience_level").isin(levels))
    return tech_postings(raw_df, read_title_rule(spark, source_dir))
