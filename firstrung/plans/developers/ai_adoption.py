"""AI tool adoption and sentiment among professional developers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from firstrung.functions.numbers import percent
from firstrung.functions.survey_answers import (
    EXPERIENCE_BANDS,
    experience_band,
    is_answered,
    is_professional,
    uses_ai,
)
from firstrung.operators.raking import rake
from firstrung.sinks.scratch import materialize
from firstrung.sources.tables import read_table

RAKING_PASSES = 20


def survey_ai_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute AI tool adoption by survey year and experience band, among those who answered."""
    answered_count = count_if(is_answered("ai_select"))
    ai_user_count = count_if(uses_ai())
    return (
        read_professionals(spark, source_dir)
        .groupBy("survey_year", experience_band().alias("experience_band"))
        .agg(
            count("*").alias("respondents"),
            answered_count.alias("answered"),
            ai_user_count.alias("ai_users"),
            percent(ai_user_count, answered_count).alias("adoption_pct"),
        )
    )


def survey_ai_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute sentiment towards AI tools by country and year, along with each year's overall score.

    The net score is the percentage of positive answers minus the percentage of negative answers.
    """
    sentiment = col("ai_sent")
    country = col("country")
    country_counts = (
        read_professionals(spark, source_dir)
        .filter(is_answered(sentiment))
        .groupBy("survey_year", when(is_answered(country), country).alias("country"))
        .agg(
            count("*").alias("answered"),
            count_if(sentiment.isin("Positive", "Very positive")).alias("positive"),
            count_if(sentiment.isin("Negative", "Very negative")).alias("negative"),
        )
    )
    net_positive = col("positive") - col("negative")
    yearly_scores = country_counts.groupBy("survey_year").agg(
        percent(F.sum(net_positive), F.sum("answered")).alias("year_net_score")
    )
    country_scores = country_counts.withColumn(
        "net_score", percent(net_positive, "answered")
    )
    return country_scores.join(yearly_scores, "survey_year")


def survey_reweighted_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reweight respondents to a common distribution so AI adoption is comparable across years.

    Sample composition varies by year, so each year is raked to the marginal distributions of
    country and experience band pooled over all years.
    """
    strata = materialize(
        read_professionals(spark, source_dir)
        .filter(is_answered("country") & is_answered("ai_select"))
        .groupBy("survey_year", "country", experience_band().alias("experience_band"))
        .agg(count("*").alias("respondents"), count_if(uses_ai()).alias("ai_users"))
    )
    weighted = rake(
        strata,
        group="survey_year",
        row="country",
        column="experience_band",
        column_values=EXPERIENCE_BANDS,
        count="respondents",
        passes=RAKING_PASSES,
    )
    weight = col("weight")
    adoption = percent(
        F.sum(weight * col("ai_users")), F.sum(weight * col("respondents"))
    )
    yearly_adoption = weighted.groupBy("survey_year").agg(
        adoption.alias("year_adoption_pct")
    )
    return weighted.join(yearly_adoption, "survey_year")


def read_professionals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw survey responses of professional developers, including the survey year."""
    return read_table(spark, source_dir, "survey_responses").filter(is_professional())
