"""Technology usage among professional developers and demand in job postings."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    split,
)

from firstrung.functions.numbers import percent, sum_or_zero
from firstrung.functions.posting_terms import is_entry_level
from firstrung.functions.survey_answers import list_entries, technologies, uses_ai
from firstrung.operators.itemsets import frequent_itemsets
from firstrung.operators.joins import size_aware_join
from firstrung.operators.mentions import count_mentions
from firstrung.operators.ranking import value_rank_counts
from firstrung.plans.developers.ai_adoption import read_professionals
from firstrung.plans.warehouse.unified import read_tech_postings
from firstrung.sinks.scratch import materialize

CATEGORY_BY_LIST_COLUMN = {
    "language_have_worked_with": "language",
    "webframe_have_worked_with": "framework",
    "ai_tool_currently_using": "ai_use",
}


def survey_technology_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank languages, web frameworks and AI uses by year, including the previous year's share.

    Shares are relative to the professionals who listed at least one item in that category. Ties
    receive the same rank.
    """
    answers = (
        read_professionals(spark, source_dir)
        .withColumnsRenamed(CATEGORY_BY_LIST_COLUMN)
        .unpivot(
            "survey_year", list(CATEGORY_BY_LIST_COLUMN.values()), "kind", "answer"
        )
    )
    group_keys = ["survey_year", "kind"]
    counts = materialize(_count_technology_users(answers, "answer", group_keys))
    respondents = counts.groupBy(*group_keys).agg(
        F.sum("named_first").alias("respondents")
    )
    join_key = concat_ws(" ", *group_keys, "users")
    ranks = materialize(
        value_rank_counts(counts, "users", *group_keys)
        .join(respondents, group_keys)
        .select(join_key.alias("standing"), "above", "respondents")
    )
    prev_year = (
        Window.partitionBy("kind", "technology")
        .orderBy("survey_year")
        .rangeBetween(-1, -1)
    )
    share = percent("users", "respondents")
    keyed_counts = counts.withColumn("standing", join_key)
    return size_aware_join(keyed_counts, ranks, "standing", "inner").select(
        *group_keys,
        "technology",
        "users",
        share.alias("share_pct"),
        (col("above") + 1).cast("int").alias("place"),
        F.max(share).over(prev_year).alias("previous_share_pct"),
    )


def framework_supply_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each web framework's users in the latest survey with the postings that mention it.

    A mention is a case-insensitive substring match in a tech posting's title or description.
    """
    professionals = read_professionals(spark, source_dir)
    latest_year = professionals.agg(F.max("survey_year")).scalar()
    latest_responses = professionals.filter(col("survey_year") == latest_year)
    supply = materialize(
        _count_technology_users(
            latest_responses, "webframe_have_worked_with", []
        ).withColumn("term", lower("technology"))
    )

    # Terms come from ';'-delimited lists, so a match cannot span the title and description.
    text = lower(concat_ws(";", "job_title", "job_description"))
    postings = read_tech_postings(spark, source_dir)
    demand = materialize(
        count_mentions(
            postings, text, supply.select("term").distinct(), ["seniority_category"]
        )
        .groupBy("term")
        .agg(
            F.sum("rows").alias("job_count"),
            sum_or_zero("rows", where=is_entry_level()).alias("entry_count"),
        )
    )
    total_respondents = supply.agg(F.sum("named_first")).scalar()
    total_jobs = demand.filter(col("term").isNull()).select("job_count").scalar()
    return (
        supply.join(demand, "term", "left")
        .fillna(0)
        .select(
            col("technology").alias("framework"),
            col("users").alias("developers"),
            percent("users", total_respondents).alias("supply_pct"),
            "job_count",
            "entry_count",
            percent("job_count", total_jobs).alias("demand_pct"),
        )
    )


def survey_common_stacks(
    spark: SparkSession, source_dir: str, min_support_pct: float = 5, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets (stacks) of languages and frameworks, and count each one's AI users.

    All years are pooled. A stack has two to `max_size` technologies and is frequent if at least
    `min_support_pct` percent of the professionals who listed any technology use the entire stack.
    """
    skill_sets = materialize(
        read_professionals(spark, source_dir)
        .groupBy(array_join(sort_array(technologies()), ";").alias("toolbox"))
        .agg(count("*").alias("developers"), count_if(uses_ai()).alias("ai_users"))
    ).filter(col("toolbox") != "")
    (total_developers,) = skill_sets.agg(sum_or_zero("developers")).first()
    stacks = frequent_itemsets(
        skill_sets.withColumn("items", split("toolbox", ";")),
        weight="developers",
        min_weight=math.ceil(total_developers * min_support_pct / 100),
        max_size=max_size,
        measures=["ai_users"],
    )
    return stacks.filter(size("itemset") > 1).select(
        array_join("itemset", ";").alias("stack"),
        size("itemset").alias("stack_size"),
        "developers",
        percent("developers", lit(total_developers)).alias("support_pct"),
        "ai_users",
    )


def _count_technology_users(
    responses: DataFrame, list_column: str, keys: list[str]
) -> DataFrame:
    """Count the `users` of each `technology` in a list column.

    Each non-empty list has exactly one entry at position 0, so `named_first` sums to the number of
    respondents who answered.
    """
    entries = responses.select(
        *keys, posexplode(list_entries(list_column)).alias("position", "technology")
    )
    return entries.groupBy(*keys, "technology").agg(
        count("*").alias("users"), count_if(col("position") == 0).alias("named_first")
    )
