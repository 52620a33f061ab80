"""Data quality audits for the raw tables."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    struct,
    timestamp_millis,
    unix_date,
    when,
)

from firstrung.functions.columns import string_array
from firstrung.functions.dates import MILLIS_PER_DAY, epoch_millis
from firstrung.functions.numbers import percent, sum_or_zero
from firstrung.functions.posting_terms import seniority_of
from firstrung.functions.text import digest
from firstrung.functions.title_rule import with_lowered_title
from firstrung.plans.warehouse.unified import is_tech_posting
from firstrung.sinks.scratch import materialize
from firstrung.sources.schemas import (
    POSTING_NUMERIC_COLUMNS,
    POSTING_STRING_COLUMNS,
    POSTING_TYPES,
)
from firstrung.sources.tables import read_table, read_title_rule

SUPPLEMENTS = ("job_skills", "job_industries")
# These tables have no timestamp column, so their freshness cannot be checked.
STATIC_SOURCES = (*SUPPLEMENTS, "survey_responses")

# Postings are downloaded once a year, so a healthy table may be more than a year old.
WARN_AFTER_DAYS = 400
ERROR_AFTER_DAYS = 500
REVIEW_DATES = (date(2025, 1, 1), date(2025, 7, 1), date(2026, 1, 1))

_DIGEST_BYTES = 32


class StaleSourceError(RuntimeError):
    """Raised when the postings table fails the freshness check."""


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    as_of: Sequence[date] = REVIEW_DATES,
    strict: bool = False,
) -> DataFrame:
    """Check source freshness: warn after 400 days, fail after 500, and skip static sources.

    Age is measured at midnight UTC on each `as_of` date rather than at the current time, so results
    are reproducible. The check fails if no posting has a valid listing time. If `strict` is set, a
    failure raises `StaleSourceError` so that a scheduler can detect it.
    """
    latest_millis = F.max(epoch_millis("original_listed_time"))
    latest_by_source = {"postings": latest_millis} | dict.fromkeys(
        STATIC_SOURCES, lit(None)
    )
    summaries = [
        read_table(spark, source_dir, name).agg(
            lit(name).alias("source"),
            count("*").alias("row_count"),
            millis.alias("newest"),
        )
        for name, millis in latest_by_source.items()
    ]
    as_of_millis = unix_date("as_of").cast("bigint") * MILLIS_PER_DAY
    age_days = (as_of_millis - col("newest")) / MILLIS_PER_DAY
    status = (
        when(col("source").isin(*STATIC_SOURCES), "skipped")
        .when(age_days <= WARN_AFTER_DAYS, "pass")
        .when(age_days <= ERROR_AFTER_DAYS, "warn")
        .otherwise("error")
    )
    report = (
        reduce(DataFrame.unionByName, summaries)
        .withColumn("as_of", explode(lit(list(as_of))))
        .select(
            "source",
            "as_of",
            "row_count",
            timestamp_millis("newest").alias("newest_at"),
            age_days.alias("age_days"),
            status.alias("status"),
        )
    )
    if strict and not report.filter(col("status") == "error").isEmpty():
        raise StaleSourceError(
            f"no posting in {source_dir} is within {ERROR_AFTER_DAYS} days"
        )
    return report


def supplement_version_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """List job ids that appear in the postings or in a supplement table, but not in both.

    Many unmatched ids indicate that the tables come from different downloads. Rows from all three
    tables are counted per job id in a single shuffle instead of four anti joins.
    """
    tables = ("postings", *SUPPLEMENTS)
    id_dfs = [
        read_table(spark, source_dir, name).select("job_id", lit(name).alias("table"))
        for name in tables
    ]
    count_exprs = [count_if(col("table") == name).alias(name) for name in tables]
    job_ids = reduce(DataFrame.unionByName, id_dfs).filter(col("job_id").isNotNull())
    row_counts = (
        job_ids.groupBy("job_id")
        .agg(*count_exprs)
        .unpivot(
            ["job_id", "postings"], list(SUPPLEMENTS), "supplement", "supplement_rows"
        )
    )
    has_posting = col("postings") > 0
    return row_counts.filter(has_posting != (col("supplement_rows") > 0)).select(
        "supplement",
        "job_id",
        when(has_posting, "no_supplement").otherwise("no_posting").alias("problem"),
        greatest("postings", "supplement_rows").alias("row_count"),
    )


def postings_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each raw postings column, distinguishing nulls from blanks as staging does."""
    value_counts = (
        read_table(spark, source_dir, "postings")
        .select(
            posexplode(array(*map(_profiled_cell, POSTING_TYPES))).alias("id", "cell")
        )
        .groupBy("id", "cell.bigint", "cell.double", "cell.string")
        .agg(
            count("*").alias("rows"),
            F.max("cell.length").alias("length"),
            F.max("cell.is_padded").alias("is_padded"),
        )
        .withColumn(
            "is_null", coalesce("bigint", "double").isNull() & col("string").isNull()
        )
    )
    # Ensure every column gets a profile row, even if the table is empty.
    column_ids = spark.range(len(POSTING_TYPES), numPartitions=1)
    is_text = col("column_name").isin(*POSTING_STRING_COLUMNS)
    return (
        value_counts.unionByName(column_ids, allowMissingColumns=True)
        .withColumn("column_name", string_array(POSTING_TYPES)[col("id")])
        .groupBy("column_name")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero("rows", where=col("is_null")).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            when(is_text, sum_or_zero("rows", where=col("length") == 0)).alias(
                "blank_count"
            ),
            when(is_text, sum_or_zero("rows", where=col("is_padded"))).alias(
                "padded_count"
            ),
            F.max("length").cast("bigint").alias("max_length"),
        )
    )


def repeated_job_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate job ids and how much each inflates the mart counts.

    A `distinct_rows` of 1 indicates exact duplicates; higher values indicate conflicting versions.
    """
    rule = read_title_rule(spark, source_dir)
    postings = read_table(spark, source_dir, "postings").filter(
        col("job_id").isNotNull()
    )
    versions = (
        with_lowered_title(postings)
        .withColumns(
            {
                "texts": digest(*POSTING_STRING_COLUMNS),
                "reaches_marts": is_tech_posting(rule),
            }
        )
        .groupBy(*POSTING_NUMERIC_COLUMNS, "texts")
        .agg(count("*").alias("rows"), count_if("reaches_marts").alias("tech"))
    )
    job_counts = versions.groupBy("job_id").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.sum("tech").alias("tech_rows"),
        greatest(F.sum("tech") - 1, lit(0)).alias("surplus_tech_rows"),
    )
    return job_counts.filter(col("row_count") > 1)


def seniority_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows by raw experience label and category to show which labels map to 'Unknown'.

    The null label has no category because staging drops those rows.
    """
    has_tech_title = (
        col("title").isNotNull() & read_title_rule(spark, source_dir).is_tech()
    )
    label_counts = materialize(
        with_lowered_title(read_table(spark, source_dir, "postings"))
        .groupBy(col("formatted_experience_level").alias("seniority_level"))
        .agg(
            count("*").alias("row_count"),
            count_if(has_tech_title).alias("tech_title_rows"),
        )
    )
    label = col("seniority_level")
    return label_counts.select(
        label,
        when(label.isNotNull(), seniority_of(label)).alias("seniority_category"),
        "row_count",
        percent("row_count", label_counts.agg(F.sum("row_count")).scalar()).alias(
            "pct_of_rows"
        ),
        "tech_title_rows",
    )


def _profiled_cell(name: str) -> Column:
    """Wrap a value in a profiling struct with the same fields for all columns; hash long strings."""
    value, dtype = col(name), POSTING_TYPES[name]
    fields = dict.fromkeys(
        ("bigint", "double", "string", "length", "is_padded"), lit(None)
    )
    fields[dtype] = value
    if dtype == "string":
        is_long = octet_length(value) >= _DIGEST_BYTES
        fields[dtype] = when(is_long, digest(value)).otherwise(value.cast("binary"))
        fields["length"] = length(value)
        fields["is_padded"] = value.startswith(" ") | value.endswith(" ")
    return struct(*(column.alias(field) for field, column in fields.items()))
