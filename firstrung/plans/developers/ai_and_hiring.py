"""The relationship between developers' AI adoption and entry-level hiring.

The survey is annual and the postings span two calendar years, so a time series has only two data
points. Grouping by technology provides many more: each has an adoption rate among its developers
and an entry-level share among the postings that mention it. Results measure association, not
causation.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    inline,
    lit,
    struct,
    when,
)

from firstrung.functions.numbers import percent, ratio, sum_or_zero
from firstrung.functions.posting_terms import is_entry_level
from firstrung.functions.regression import weighted_line_fit
from firstrung.functions.survey_answers import is_answered, technologies, uses_ai
from firstrung.operators.mentions import count_mentions
from firstrung.plans.developers.ai_adoption import read_professionals
from firstrung.plans.warehouse.unified import read_known_seniority_postings
from firstrung.sinks.scratch import materialize


def ai_exposure_by_technology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute AI adoption and the entry-level share of postings by technology and year.

    Counts cover tech postings with known seniority from the survey year that mention the
    technology. Matching is whole-word and case-sensitive to avoid false positives for terms such as
    'Go' and 'R'. A null technology marks the market-wide row. Technologies with no mentions have
    posting counts of 0.
    """
    technologies_with_rollup = array_append(technologies(), lit(None).cast("string"))
    adoption = materialize(
        read_professionals(spark, source_dir)
        .filter(is_answered("ai_select"))
        .withColumn("technology", explode(technologies_with_rollup))
        .groupBy("survey_year", "technology")
        .agg(
            count("*").alias("developers"),
            percent(count_if(uses_ai()), count("*")).alias("adoption_pct"),
        )
    )
    terms = adoption.select("technology").dropna().distinct()
    postings = read_known_seniority_postings(spark, source_dir)
    text = concat_ws(";", "job_title", "job_description")
    hiring = (
        count_mentions(
            postings, text, terms, ["post_year", "seniority_category"], whole_words=True
        )
        .groupBy("post_year", "term")
        .agg(
            F.sum("rows").alias("job_count"),
            sum_or_zero("rows", where=is_entry_level()).alias("entry_count"),
        )
    )
    same_year = col("survey_year") == col("post_year")
    return (
        adoption.join(
            hiring, same_year & col("technology").eqNullSafe(col("term")), "left"
        )
        .drop("term", "post_year")
        .fillna(0, ["job_count", "entry_count"])
        .withColumn("entry_pct", percent("entry_count", "job_count"))
    )


def ai_effect_on_entry_hiring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a weighted linear regression of the entry-level share of tech postings on AI adoption.

    `slope` is the percentage-point change in entry-level share per percentage point of adoption.
    Observations are weighted by the inverse of the combined uncertainty of both shares, so those
    based on few postings or few developers get low weights. Returns one row per comparison and year:

        across_years           market-wide, with one observation per year
        across_technologies    a cross-section of technologies within one year
        yearly_change          year-over-year change per technology, which controls for
                               technology and year fixed effects

    A posting may mention several technologies, so `standard_error` tends to be underestimated. Both
    it and `correlation` are null with fewer than three observations.
    """
    points = _comparison_points(ai_exposure_by_technology(spark, source_dir))
    fit = weighted_line_fit("adoption", "entry", "weight")
    return points.groupBy("comparison", "survey_year").agg(
        count("*").alias("points"),
        fit.mean_x.alias("mean_adoption_pct"),
        fit.mean_y.alias("mean_entry_pct"),
        fit.slope.alias("slope"),
        fit.standard_error.alias("standard_error"),
        fit.correlation.alias("correlation"),
    )


def _comparison_points(exposure: DataFrame) -> DataFrame:
    is_market = col("technology").isNull()
    prev_year_window = (
        Window.partitionBy("technology").orderBy("survey_year").rangeBetween(-1, -1)
    )
    metrics = struct("adoption_pct", "entry_pct", "uncertainty")
    with_prev_year = (
        exposure.filter(col("entry_pct").isNotNull())
        .withColumn(
            "uncertainty", ratio(lit(1), "job_count") + ratio(lit(1), "developers")
        )
        .withColumn("before", first(metrics).over(prev_year_window))
    )
    level = struct(
        when(is_market, "across_years")
        .otherwise("across_technologies")
        .alias("comparison"),
        when(~is_market, col("survey_year")).alias("survey_year"),
        col("adoption_pct").alias("adoption"),
        col("entry_pct").alias("entry"),
        (1 / col("uncertainty")).alias("weight"),
    )
    yoy_change = struct(
        lit("yearly_change").alias("comparison"),
        col("survey_year"),
        (col("adoption_pct") - col("before.adoption_pct")).alias("adoption"),
        (col("entry_pct") - col("before.entry_pct")).alias("entry"),
        (1 / (col("uncertainty") + col("before.uncertainty"))).alias("weight"),
    )
    points = with_prev_year.select(inline(array(level, when(~is_market, yoy_change))))
    return points.filter(col("weight").isNotNull())
