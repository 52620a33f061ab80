"""Job accessibility for applicants, measured by the postings each developer qualifies for."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from firstrung.functions.posting_terms import is_entry_level, required_years
from firstrung.functions.survey_answers import professional_years, technologies
from firstrung.operators.containment import find_contained_sets
from firstrung.operators.joins import lookup_join
from firstrung.operators.mentions import find_mentions
from firstrung.plans.developers.ai_adoption import read_professionals
from firstrung.plans.warehouse.unified import read_tech_postings
from firstrung.sinks.scratch import materialize


def developer_job_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the tech postings each surveyed developer qualifies for by skills and experience.

    A posting's stack is the set of survey technologies it mentions (whole-word, case-sensitive).
    The posting matches a developer if its stack is a non-empty subset of their skill set, and is
    reachable if they also have the required years of experience. Stacks and skill sets are
    deduplicated before matching.
    """
    developers = read_professionals(spark, source_dir).select(
        "survey_year",
        "response_id",
        professional_years().alias("years_pro"),
        sort_array(technologies()).alias("holder"),
    )
    skill_sets = materialize(developers.select("holder").distinct())
    demand = materialize(
        _aggregate_stack_demand(read_tech_postings(spark, source_dir), skill_sets)
    )
    matches = find_contained_sets(
        skill_sets, materialize(demand.select("subset").distinct())
    )
    # Required years have at most two digits, so each skill set collects at most 100 entries.
    counts_by_years = (
        lookup_join(matches, demand, "subset", "inner")
        .groupBy("holder", "years")
        .agg(F.sum("jobs").alias("jobs"), F.sum("entry_jobs").alias("entry_jobs"))
        .groupBy("holder")
        .agg(collect_list(struct("years", "jobs", "entry_jobs")).alias("matching"))
    )
    reachable = F.filter(
        "matching", lambda bucket: bucket["years"] <= zeroifnull("years_pro")
    )
    count_arrays = {
        "stack_matches": col("matching.jobs"),
        "reachable": reachable["jobs"],
        "entry_reachable": reachable["entry_jobs"],
    }
    zero = lit(0).cast("bigint")
    totals = {
        name: coalesce(aggregate(counts, zero, lambda acc, x: acc + x), zero)
        for name, counts in count_arrays.items()
    }
    reach = lookup_join(developers, counts_by_years, "holder").withColumns(totals)
    return reach.drop("holder", "matching")


def _aggregate_stack_demand(
    tech_postings: DataFrame, skill_sets: DataFrame
) -> DataFrame:
    """Count `jobs` and `entry_jobs` by stack (the `subset` column) and required `years`."""
    vocabulary = skill_sets.select(explode("holder")).distinct()
    postings = tech_postings.withColumn("years", zeroifnull(required_years()))
    # Terms come from ';'-delimited lists, so a match cannot span the title and description.
    text = concat_ws(";", "job_title", "job_description")
    passthrough_columns = ["years", "seniority_category"]
    return (
        find_mentions(postings, text, vocabulary, passthrough_columns, whole_words=True)
        .groupBy("row", *passthrough_columns)
        .agg(sort_array(collect_set("term")).alias("subset"))
        .groupBy("subset", "years")
        .agg(count("*").alias("jobs"), count_if(is_entry_level()).alias("entry_jobs"))
    )
