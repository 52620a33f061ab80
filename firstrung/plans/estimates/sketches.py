"""Estimate distinct employers, applicant percentiles and top titles without shuffling raw values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    trunc,
)

from firstrung.functions.dates import month_label
from firstrung.functions.posting_terms import has_applicant_count
from firstrung.functions.title_rule import LOWERED_TITLE, with_lowered_title
from firstrung.plans.warehouse.unified import read_dated_postings, read_tech_postings
from firstrung.sinks.tables import replace_table
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.tables import read_table, read_title_rule

# A theta sketch of 2 ** 14 hashes is exact up to that many employers, then within 0.8% (1 sigma).
THETA_LG_ENTRIES = 14

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The maximum rank error of a percentile is the row count divided by this value.
PERCENTILE_ACCURACY = 2000

# Minimum share of unmatched rows for a title to count as frequent.
FREQUENT_TITLE_MIN_SHARE = 0.0045
# With this many counters, the error in a title's count is less than 0.03% of all rows.
MAX_TRACKED_TITLES = 10_000

_MERGE_BUCKETS = 256


def approx_hiring_employers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct tech employers by month and seniority, labeling subtotals 'all'.

    Stores one sketch per month and seniority, so `estimate_employers` can aggregate any subset of
    them. A theta sketch depends only on the set of ids, regardless of order or duplicates.
    """
    group_keys = ["post_month", "seniority_category"]
    sketches = (
        read_tech_postings(spark, source_dir)
        .withColumns(
            {"post_month": trunc("posted_date", "month"), "lane": _merge_bucket()}
        )
        .groupBy(*group_keys, "lane")
        .agg(
            count("*").alias("job_count"),
            theta_sketch_agg("company_id", THETA_LG_ENTRIES).alias("sketch"),
        )
        .groupBy(*group_keys)
        .agg(F.sum("job_count").alias("job_count"), _union_sketches().alias("sketch"))
        .withColumn("post_month", month_label("post_month"))
    )
    stored = replace_table(
        sketches, Warehouse.at(spark, warehouse_dir).mart("employer_sketches")
    )
    return (
        stored.cube(*group_keys)
        .agg(
            F.sum("job_count").alias("job_count"),
            estimate_employers().alias("employers"),
        )
        .fillna("all", group_keys)
    )


def estimate_employers() -> Column:
    """Return an aggregate that merges stored sketches and estimates the distinct employer count."""
    return theta_sketch_estimate(_union_sketches())


def approx_applicant_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate applicant percentiles for tech and other roles, to calibrate the ghost threshold.

    Each estimate is an observed value from its group, with a rank error of at most 0.05%.
    """
    estimates = percentile_approx(
        "applicant_count", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        read_dated_postings(spark, source_dir)
        .filter(has_applicant_count())
        .groupBy("is_tech_role", "seniority_category")
        .agg(
            count("*").alias("job_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def approx_frequent_unmatched_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the most frequent titles not matched by the tech rule, as candidates for new keywords.

    Titles are lowercased and trimmed before counting. Titles making up at least 0.5% of the
    unmatched rows are always returned, and those below 0.4% never are.
    """
    rule = read_title_rule(spark, source_dir)
    postings = read_table(spark, source_dir, "postings").filter(
        col("title").isNotNull()
    )
    max_tracked = lit(MAX_TRACKED_TITLES)
    top_k = lit(int(1 / FREQUENT_TITLE_MIN_SHARE) + 1)
    sketch = call_function("approx_top_k_accumulate", trim(LOWERED_TITLE), max_tracked)
    summary = (
        with_lowered_title(postings)
        .filter(~rule.is_tech())
        .withColumn("lane", _merge_bucket())
        .groupBy("lane")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        # Without a grouping key, an empty partition yields an untyped sketch Spark can't serialize.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
        )
    )
    top_titles = call_function("approx_top_k_estimate", "sketch", top_k)
    titles = summary.select(
        inline(top_titles).alias("title_key", "estimated_rows"), "total_rows"
    )
    return titles.filter(
        col("estimated_rows") >= col("total_rows") * FREQUENT_TITLE_MIN_SHARE
    )


def _union_sketches() -> Column:
    return theta_union_agg("sketch", THETA_LG_ENTRIES)


def _merge_bucket() -> Column:
    """Bucket the input partitions so that no single task has to merge every partial sketch."""
    return spark_partition_id() % _MERGE_BUCKETS
