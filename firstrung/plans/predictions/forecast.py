"""Daily posting forecasts, as the product of weekly seasonality, trend and seniority share.

After the initial daily aggregation, every step processes at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from firstrung.functions.numbers import ratio
from firstrung.operators.ranking import running_total, total_over
from firstrung.plans.dashboard.tiles import COUNT_COLUMNS, tile_daily_by_seniority

HORIZON_WEEKS = 2
# Half-life of the exponential decay applied to historical weeks.
HALF_LIFE_WEEKS = 2
# Lower bound on total weight and variance, below which the history is uninformative.
_EPSILON = 1e-9


def forecast_daily_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast tech postings per seniority for the last two weeks, alongside the actual counts.

    The model is fitted on all earlier days, with recent ones weighted more heavily.
    """
    series = _with_expected_total(
        _build_calendar(tile_daily_by_seniority(spark, source_dir))
    )

    def weighted_total(count_col: str) -> Column:
        return total_over(col("weight") * col(count_col))

    forecasts = []
    for seniority, count_col in COUNT_COLUMNS.items():
        share = ratio(weighted_total(count_col), weighted_total("job_count"))
        forecasts.append(
            struct(
                lit(seniority).alias("seniority_category"),
                col(count_col).alias("job_count"),
                greatest(col("expected") * share, lit(0.0)).alias("forecast"),
            )
        )
    return (
        series.withColumn("forecasts", array(*forecasts))
        .filter(col("week") >= 0)
        .select("posted_date", inline("forecasts"))
    )


def _build_calendar(daily_counts: DataFrame) -> DataFrame:
    """Build a zero-filled date spine covering the horizon and each earlier week with postings.

    The horizon starts at week 0, and only earlier days have a `weight`. Earlier weeks without
    postings are treated as missing data, so an outlier date in 1970 does not add decades of zeros.
    """
    last_date = F.max("posted_date").over(Window.partitionBy())
    week_offset = floor(col("day") / 7).cast("int")
    weeks = when(week_offset < 0, array(week_offset)).otherwise(
        lit(list(range(HORIZON_WEEKS)))
    )
    counts = struct("job_count", *COUNT_COLUMNS.values())
    week = col("week")
    day_offset = col("week") * 7 + col("weekday")
    return (
        daily_counts.withColumn("start", date_sub(last_date, 7 * HORIZON_WEEKS - 1))
        .withColumn("day", datediff("posted_date", "start"))
        .withColumn("week", explode(weeks))
        .groupBy("start", "week")
        .agg(map_from_entries(collect_list(struct("day", counts))).alias("by_day"))
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .withColumn("counts", col("by_day")[day_offset])
        .select(
            date_add("start", day_offset).alias("posted_date"),
            "week",
            "weekday",
            "counts.*",
        )
        .fillna(0)
        .withColumn("weight", when(week < 0, 2.0 ** (week / HALF_LIFE_WEEKS)))
    )


def _with_expected_total(calendar: DataFrame) -> DataFrame:
    """Add `expected`, the predicted daily posting count across all seniorities.

    Surges do not recur, so they are excluded as outliers. A surge is a day above twice its
    weekday's weighted median, plus a margin for noise in small counts.
    """
    job_count = col("job_count")
    week = col("week")
    weight = col("ordinary_weight")

    def weighted_mean(value: Column, *partition_cols: str) -> Column:
        total_weight = total_over(when(value.isNotNull(), weight), *partition_cols)
        return total_over(weight * value, *partition_cols) / greatest(
            total_weight, lit(_EPSILON)
        )

    cumulative_weight = running_total("weight", job_count, "weekday")
    in_upper_half = 2 * cumulative_weight >= total_over("weight", "weekday")
    median = F.min(when(col("in_upper_half"), job_count)).over(
        Window.partitionBy("weekday")
    )
    level = ratio(
        weighted_mean(job_count, "week"), weighted_mean(col("weekday_mean"), "week")
    )
    centered_week = week - col("mean_week")
    centered_level = col("level") - col("mean_level")
    slope = weighted_mean(centered_week * centered_level) / greatest(
        weighted_mean(centered_week**2), lit(_EPSILON)
    )
    return (
        calendar.withColumn("in_upper_half", in_upper_half)
        .withColumn("ordinary_weight", when(job_count <= 2 * median + 3, col("weight")))
        .withColumn("weekday_mean", weighted_mean(job_count, "weekday"))
        .withColumns({"level": level, "mean_week": weighted_mean(week)})
        .withColumn("mean_level", weighted_mean(col("level")))
        .withColumn("trend", col("mean_level") + slope * centered_week)
        .withColumn("expected", col("weekday_mean") * col("trend"))
    )
