"""Diagnostic reports for maintaining the tech-title rule.

These jobs read all raw postings, including those dropped in staging. They aggregate by title first,
so each keyword is evaluated once per distinct title.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    least,
    lit,
    row_number,
    sha2,
    size,
    when,
)

from firstrung.functions.numbers import ratio, sum_or_zero
from firstrung.functions.title_rule import EXCLUDE, INCLUDE, with_lowered_title
from firstrung.sinks.scratch import materialize
from firstrung.sources.tables import read_table, read_title_rule


def title_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct title's verdict with its matching include and exclude keywords."""
    rule = read_title_rule(spark, source_dir)
    return with_lowered_title(read_distinct_titles(spark, source_dir)).select(
        "title",
        "row_count",
        array_join(rule.hits(INCLUDE), "|").alias("include_hits"),
        array_join(rule.hits(EXCLUDE), "|").alias("exclude_hits"),
        rule.verdict().alias("verdict"),
    )


def title_rule_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each keyword's impact to find unused, redundant and overly broad keywords.

    A keyword is decisive for a row if removing it alone would flip the row's tech flag.
    """
    rule = read_title_rule(spark, source_dir)
    titles = with_lowered_title(read_distinct_titles(spark, source_dir)).select(
        "row_count",
        rule.hits(INCLUDE).alias("includes"),
        rule.hits(EXCLUDE).alias("excludes"),
    )
    include_count = size("includes")
    exclude_count = size("excludes")
    decisive_include = when(
        (include_count == 1) & (exclude_count == 0), get("includes", 0)
    )
    decisive_exclude = when(
        (include_count > 0) & (exclude_count == 1), get("excludes", 0)
    )
    keyword_matches = titles.select(
        "row_count",
        ((include_count > 0) & (exclude_count == 0)).alias("is_tech"),
        coalesce(decisive_include, decisive_exclude).alias("decisive_keyword"),
        explode(concat("includes", "excludes")).alias("keyword"),
    )
    is_decisive = col("keyword") == col("decisive_keyword")
    impact = keyword_matches.groupBy("keyword").agg(
        F.sum("row_count").alias("matched_rows"),
        sum_or_zero("row_count", where=col("is_tech")).alias("tech_rows"),
        sum_or_zero("row_count", where=is_decisive).alias("decisive_rows"),
    )
    return (
        read_table(spark, source_dir, "title_rules")
        .join(impact, "keyword", "left")
        .fillna(0)
    )


def title_review_sample(
    spark: SparkSession, source_dir: str, titles_per_verdict: int = 100
) -> DataFrame:
    """Return a deterministic sample of titles, stratified by verdict, for manual review.

    Titles with the smallest SHA-256 hashes are selected, so the sample is independent of row order
    and frequency. `weight` is the number of distinct titles each sampled title represents. Spark
    applies the limit within each task before shuffling by verdict.
    """
    rule = read_title_rule(spark, source_dir)
    titles = materialize(
        with_lowered_title(read_distinct_titles(spark, source_dir)).select(
            "title", rule.verdict().alias("verdict"), "row_count"
        )
    )
    hash_rank = row_number().over(Window.partitionBy("verdict").orderBy("lot"))
    sampled_titles = (
        titles.withColumn("lot", sha2("title", 256))
        .withColumn("draw", hash_rank)
        .filter(col("draw") <= titles_per_verdict)
    )
    weight = ratio(count("*"), least(count("*"), lit(titles_per_verdict)))
    verdict_weights = broadcast(titles.groupBy("verdict").agg(weight.alias("weight")))
    return sampled_titles.join(verdict_weights, "verdict").select(
        *titles.columns, "weight"
    )


def read_distinct_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct non-null `title` in the raw postings with its `row_count`."""
    postings = read_table(spark, source_dir, "postings").filter(
        col("title").isNotNull()
    )
    return postings.groupBy("title").agg(count("*").alias("row_count"))
