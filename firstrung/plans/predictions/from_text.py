"""Text classifiers that predict missing seniority and detect tech roles missed by the title rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    asinh,
    col,
    element_at,
    when,
)

from firstrung.functions.columns import string_array
from firstrung.functions.posting_terms import KNOWN_SENIORITIES, has_known_seniority
from firstrung.operators.linear_models import fit_logistic
from firstrung.operators.word_model import fit_word_model
from firstrung.plans.predictions.holdout import is_training_job
from firstrung.plans.warehouse.unified import read_dated_postings, read_tech_postings
from firstrung.sinks.scratch import materialize


def learn_missing_seniority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict seniority from title and description for postings excluded from the trends mart.

    Returns all tech postings outside the training set: those with unknown seniority, and labelled
    holdout rows for evaluating the predictions.
    """
    tech_postings = read_tech_postings(spark, source_dir)
    is_training = is_training_job() & has_known_seniority()
    classes = string_array(KNOWN_SENIORITIES)
    model = fit_word_model(
        tech_postings.filter(is_training),
        texts=["job_title", "job_description"],
        label=array_position(classes, col("seniority_category")) - 1,
        classes=len(KNOWN_SENIORITIES),
    )
    best_score = array_max("scores")
    best_class = element_at(classes, array_position("scores", best_score).cast("int"))
    return (
        tech_postings.filter(~is_training)
        .withColumn("scores", model.scores())
        .select(
            "job_id",
            "job_title",
            "seniority_category",
            has_known_seniority().alias("is_holdout"),
            when(best_score > float("-inf"), best_class).alias("predicted_category"),
        )
    )


def learn_missed_tech_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each dated posting is a tech role, based on its description.

    A high `tech_score` on a non-tech posting suggests a keyword is missing from the title rule; a
    low score on a tech posting suggests one is too broad. Naive Bayes is overconfident, so its log
    odds are calibrated with a logistic regression on the training rows, preserving their ranking.
    """
    postings = read_dated_postings(spark, source_dir).withColumn(
        "is_holdout", ~is_training_job()
    )
    is_tech = col("is_tech_role")
    is_training = ~col("is_holdout")
    model = fit_word_model(
        postings.filter(is_training), ["job_description"], is_tech, classes=2
    )

    output_cols = ["job_id", "job_title", "is_tech_role", "is_holdout"]
    scaled_log_odds = asinh(col("scores")[1] - col("scores")[0]).alias("evidence")
    scored = materialize(
        postings.withColumn("scores", model.scores()).select(
            *output_cols, scaled_log_odds
        )
    )
    probability = fit_logistic(scored.filter(is_training), [col("evidence")], is_tech)
    return scored.select(*output_cols, probability.alias("tech_score"))
