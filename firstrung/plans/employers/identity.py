"""Entity resolution for employers that post under multiple ids and names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lower, trim, when

from firstrung.functions.numbers import whole_number
from firstrung.functions.posting_terms import is_ghost
from firstrung.functions.title_rule import with_lowered_title
from firstrung.operators.components import connected_components
from firstrung.operators.joins import lookup_join
from firstrung.plans.warehouse.unified import is_tech_posting
from firstrung.sinks.scratch import materialize
from firstrung.sources.tables import read_table, read_title_rule


def employer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group company ids linked by shared names and count ghost postings per resolved employer.

    Names are lowercased and trimmed before matching, and blank names never match. Returns one row
    per company id, with the smallest id in its group as the `group_id`.
    """
    aliases = materialize(_read_company_aliases(spark, source_dir))
    components = connected_components(_build_alias_edges(aliases)).withColumnRenamed(
        "node", "company_id"
    )
    members = materialize(
        aliases.groupBy("company_id")
        .agg(F.sum("eligible").alias("eligible"), F.sum("ghosts").alias("ghosts"))
        .join(components, "company_id", "left")
        .withColumn("component", coalesce("component", "company_id"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("company_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("eligible").alias("group_eligible"),
        F.sum("ghosts").alias("group_ghosts"),
    )
    member_ids = members.select("company_id", "component")
    return lookup_join(member_ids, group_stats, "component").drop("component")


def _read_company_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return eligible and ghost posting counts per company id and normalized name."""
    rule = read_title_rule(spark, source_dir)
    postings = read_table(spark, source_dir, "postings").filter(
        col("company_id").isNotNull()
    )
    return (
        with_lowered_title(postings)
        .withColumn(
            "applicant_count", when(is_tech_posting(rule), whole_number("applies"))
        )
        .groupBy("company_id", trim(lower("company_name")).alias("name"))
        .agg(
            count("applicant_count").alias("eligible"),
            count_if(is_ghost()).alias("ghosts"),
        )
    )


def _build_alias_edges(aliases: DataFrame) -> DataFrame:
    """Link the n ids that share a name to the smallest one, giving n edges instead of all pairs."""
    named_aliases = aliases.filter(col("name") != "").select("name", "company_id")
    shared_names = (
        named_aliases.groupBy("name")
        .agg(F.min("company_id").alias("first_id"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    return lookup_join(named_aliases, shared_names, "name", "inner").select(
        "company_id", "first_id"
    )
