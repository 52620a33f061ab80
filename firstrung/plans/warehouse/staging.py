"""Staging layer: standardize raw column names and types. Rows are not deduplicated."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from firstrung.functions.dates import date_of_millis
from firstrung.functions.numbers import whole_number
from firstrung.functions.posting_terms import seniority_of
from firstrung.functions.survey_answers import is_professional
from firstrung.functions.title_rule import TitleRule, with_lowered_title
from firstrung.sources.tables import read_table, read_title_rule

# Lineage tag added to every staged posting.
DATA_SOURCE = "linkedin_2023_2024"


def stage_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage raw postings with typed columns, UTC dates, a tech flag and a seniority category."""
    return clean_postings(
        read_table(spark, source_dir, "postings"), read_title_rule(spark, source_dir)
    )


def stage_job_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the posting-to-skill mapping, dropping rows with a null job ID or skill code."""
    return clean_job_skills(read_table(spark, source_dir, "job_skills"))


def stage_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the technology and AI answers of professional developers for all survey years."""
    return clean_survey(read_table(spark, source_dir, "survey_responses"))


def is_stageable() -> Column:
    """Return whether a raw posting has a non-null title and level. Blank strings are accepted."""
    return col("title").isNotNull() & col("formatted_experience_level").isNotNull()


def clean_postings(
    raw_df: DataFrame, rule: TitleRule, keep: Sequence[str] = ()
) -> DataFrame:
    """Stage raw postings, batch or streaming. Columns named in `keep` pass through."""
    return with_lowered_title(raw_df.filter(is_stageable())).select(
        *_typed_columns(raw_df.sparkSession.sparkContext),
        rule.is_tech().alias("is_tech_role"),
        seniority_of("formatted_experience_level").alias("seniority_category"),
        *keep,
    )


def clean_job_skills(raw_df: DataFrame) -> DataFrame:
    """Stage raw skill rows. Skill codes are left unchanged, even if they contain a ';'."""
    valid_df = raw_df.filter(col("job_id").isNotNull() & col("skill_abr").isNotNull())
    return valid_df.select("job_id", col("skill_abr").alias("skill_id"))


def clean_survey(raw_df: DataFrame) -> DataFrame:
    """Stage raw survey rows. 'NA' answers and ';'-delimited lists are left unchanged."""
    return raw_df.filter(is_professional()).select(
        "response_id",
        "country",
        "years_code_pro",
        "main_branch",
        "language_have_worked_with",
        "webframe_have_worked_with",
        col("ai_select").alias("ai_use_currently"),
        col("ai_sent").alias("ai_sentiment"),
        col("ai_tool_currently_using").alias("ai_tools_used"),
    )


@lru_cache(maxsize=1)
def _typed_columns(_context: SparkContext) -> tuple[Column, ...]:
    """Return the column expressions for staged postings.

    Cached per SparkContext, as nearly every job needs them and building them takes many JVM calls.
    """
    posted_date = date_of_millis("original_listed_time")
    return (
        col("job_id"),
        col("company_id"),
        col("company_name"),
        col("title").alias("job_title"),
        col("formatted_experience_level").alias("seniority_level"),
        col("formatted_work_type").alias("work_type"),
        (whole_number("remote_allowed") != 0).alias("is_remote"),
        col("location"),
        whole_number("applies").alias("applicant_count"),
        whole_number("views").alias("listing_views"),
        col("description").alias("job_description"),
        posted_date.alias("posted_date"),
        date_of_millis("expiry").alias("expiry_date"),
        lit(DATA_SOURCE).alias("data_source"),
        year(posted_date).cast("bigint").alias("post_year"),
    )
