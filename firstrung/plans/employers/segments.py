"""Cluster employers by hiring behavior."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, lit, ln, stddev_pop

from firstrung.functions.numbers import ratio
from firstrung.functions.posting_terms import is_entry_level, is_ghost, is_reportable
from firstrung.operators.concurrency import run_concurrently
from firstrung.plans.warehouse.unified import read_eligible_postings
from firstrung.sinks.scratch import materialize

# K-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_STARTS = 2
_ITERATIONS = 10
# Standard deviations below this are floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def employer_segments(
    spark: SparkSession, source_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster the companies in the ghost mart by hiring behavior using k-means.

    The features are log posting count, ghost rate, entry-level share and remote share, all
    standardized. Segment numbers are arbitrary labels.
    """
    job_count = count("*")
    companies = materialize(
        read_eligible_postings(spark, source_dir)
        .groupBy("company_name")
        .agg(
            job_count.alias("job_count"),
            ratio(count_if(is_ghost()), job_count).alias("ghost_share"),
            ratio(count_if(is_entry_level()), job_count).alias("entry_share"),
            ratio(count_if("is_remote"), job_count).alias("remote_share"),
        )
        .filter(is_reportable("job_count"))
    )
    features = [
        ln("job_count"),
        *map(col, ("ghost_share", "entry_share", "remote_share")),
    ]
    scaled_features = _standardize_features(companies, features)
    if not scaled_features:
        return companies.withColumn("segment", lit(0))

    training_data = companies.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # MLlib's block solver fails if there are fewer distinct points than segments.
    estimators = (
        KMeans(
            k=segments,
            maxIter=_ITERATIONS,
            seed=seed,
            solver="row",
            predictionCol="segment",
        )
        for seed in range(_NUM_STARTS)
    )
    models = run_concurrently(
        spark, *(partial(kmeans.fit, training_data) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).drop("features")


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    stats = df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev and stddev > _MIN_STDDEV
    ]
