"""Employer effects on applicant counts, controlling for job attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p, when

from firstrung.operators.additive_effects import additive_effects
from firstrung.plans.warehouse.unified import read_eligible_postings


def applicant_pull_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how employer, location, work type, seniority and remote work affect applicant counts.

    ln(1 + applicants) for a tech posting is modelled as an intercept plus one effect per factor, so
    an effect of 0.1 means about 10% more applicants. `raw_mean` is a factor level's mean before
    adjusting for the other factors. Regularization shrinks the effects of rare levels towards zero.
    All levels are retained, including null and ''. Negative applicant counts are excluded.
    """
    factors = {
        "company": col("company_name"),
        "location": col("location"),
        "work_type": col("work_type"),
        "seniority": col("seniority_category"),
        "remote": when(col("is_remote"), "remote").otherwise("onsite"),
    }
    postings = read_eligible_postings(spark, source_dir).filter(
        col("applicant_count") >= 0
    )
    effects = additive_effects(postings, factors, log1p("applicant_count"))
    return effects.withColumnRenamed("rows", "job_count")
