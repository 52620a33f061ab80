"""Applicant count models for tech postings. Counts are modelled as ln(1 + applicants)."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from firstrung.functions.posting_terms import (
    KNOWN_SENIORITIES,
    has_applicant_count,
    has_seniority,
    is_agency,
    is_ghost,
)
from firstrung.operators.joins import lookup_join
from firstrung.operators.linear_models import fit_least_squares, fit_logistic
from firstrung.plans.predictions.holdout import is_training_job
from firstrung.plans.warehouse.unified import read_tech_postings
from firstrung.sinks.scratch import materialize

# Work types with their own indicator feature; all others are treated as full-time.
_WORK_TYPES = ("Contract", "Internship", "Part-time")
# Knots of the linear spline relating views to applicants, on the ln(1 + views) scale.
_VIEW_SPLINE_KNOTS = (0, 2, 4)
# Cap predictions, since a count cannot exceed the bigint range.
_MAX_LOG_APPLICANTS = math.log(2**63)
# Number of postings at which an employer's mean residual is shrunk by half.
_SMOOTHING_WEIGHT = 2


def learn_missing_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing applicant counts, which exclude tech postings from both company marts.

    Page views are the main predictor, with listing features as the fallback when views are missing.
    Returns all tech postings outside the training set; holdout rows include their actual count.
    """
    has_count = coalesce(col("applicant_count") >= 0, lit(False))
    is_training = is_training_job() & has_count
    views = col("listing_views")
    tech_postings = (
        read_tech_postings(spark, source_dir)
        .withColumns(_listing_features())
        .withColumn("log_views", when(views >= 0, log1p(views)))
    )
    is_missing_views = col("log_views").isNull()
    features = [
        is_missing_views,
        *(is_missing_views & col(name) for name in _listing_features()),
        *(greatest(col("log_views") - knot, lit(0)) for knot in _VIEW_SPLINE_KNOTS),
    ]
    log_prediction = fit_least_squares(
        tech_postings.filter(is_training), features, log1p("applicant_count")
    )
    return (
        tech_postings.filter(~is_training)
        .withColumn("estimate", log_prediction)
        .select(
            "job_id",
            "company_name",
            "applicant_count",
            has_count.alias("is_holdout"),
            _log_to_count(col("estimate")).alias("predicted_applicants"),
        )
    )


def learn_ghost_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that a tech posting becomes a suspected ghost posting.

    Uses features available at posting time: listing attributes and an employer target encoding
    built from training postings. Returns all tech postings outside the training set; their own
    applicant and view counts do not affect their scores.
    """
    listing_features = _listing_features()
    is_training = is_training_job() & has_applicant_count()
    postings = materialize(
        read_tech_postings(spark, source_dir).select(
            "job_id",
            "company_id",
            "company_name",
            is_ghost().alias("is_ghost"),
            when(is_training, log1p(greatest("applicant_count", lit(0)))).alias(
                "drawn"
            ),
            *(feature.alias(name) for name, feature in listing_features.items()),
        )
    )
    features = list(map(col, listing_features))
    has_training_target = col("drawn").isNotNull()
    baseline = fit_least_squares(
        postings.filter(has_training_target), features, col("drawn")
    )
    postings = _with_employer_target_encoding(
        postings.withColumn("surplus", col("drawn") - baseline)
    )
    features.append(col("appeal"))
    risk = fit_logistic(postings.filter(has_training_target), features, col("is_ghost"))
    return postings.filter(~has_training_target).select(
        "job_id", "company_name", "is_ghost", risk.alias("ghost_risk")
    )


def _listing_features() -> dict[str, Column]:
    """Return the boolean features available at posting time, keyed by column name."""
    features = [
        *map(has_seniority, KNOWN_SENIORITIES),
        *(col("work_type") == work_type for work_type in _WORK_TYPES),
        col("is_remote"),
        is_agency(),
    ]
    return {
        f"trait_{index}": feature.eqNullSafe(True)
        for index, feature in enumerate(features)
    }


def _with_employer_target_encoding(postings: DataFrame) -> DataFrame:
    """Add `appeal`: the employer's leave-one-out mean residual (`surplus`), shrunk towards zero.

    A posting's own residual is excluded to prevent target leakage. Employer statistics stay in a
    DataFrame because the number of employers grows with the data.
    """
    employer_stats = postings.groupBy("company_id").agg(
        F.sum("surplus").alias("employer_surplus"),
        count("surplus").alias("employer_postings"),
    )
    leave_one_out_sum = col("employer_surplus") - coalesce("surplus", lit(0))
    leave_one_out_count = col("employer_postings") - col("surplus").isNotNull().cast(
        "int"
    )
    encoding = coalesce(
        leave_one_out_sum / (leave_one_out_count + _SMOOTHING_WEIGHT), lit(0)
    )
    return lookup_join(postings, employer_stats, "company_id").withColumn(
        "appeal", encoding
    )


def _log_to_count(log_count: Column) -> Column:
    clipped = least(greatest(log_count, lit(0)), lit(_MAX_LOG_APPLICANTS))
    return when(log_count.isNotNull(), expm1(clipped))
