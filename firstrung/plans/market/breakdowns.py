"""The market by place, kind of work, role family, skill and industry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    struct,
    when,
)

from firstrung.functions.numbers import exact_sum, percent, ratio
from firstrung.functions.posting_terms import (
    has_known_seniority,
    is_entry_level,
    is_ghost,
    is_reportable,
)
from firstrung.functions.title_rule import LOWERED_TITLE
from firstrung.operators.joins import lookup_join
from firstrung.operators.ranking import running_total, total_over
from firstrung.plans.warehouse.staging import stage_job_skills
from firstrung.plans.warehouse.unified import (
    read_eligible_postings,
    read_known_seniority_postings,
    read_tech_postings,
    tech_postings,
)
from firstrung.sinks.scratch import materialize
from firstrung.sources.tables import read_table, read_title_rule

CUBE_DIMENSIONS = ("seniority_category", "work_type", "is_remote")


def entry_competition_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show where entry-level competition is fiercest: postings, employers and applicants per place.

    The median is exact. It is read off a histogram of applicant counts, so the largest place holds
    a row per distinct count and not one per posting.
    """
    entry = read_eligible_postings(spark, source_dir).filter(is_entry_level())
    histogram = _applicant_histogram_with_employers(entry).withColumns(
        {
            "up_to_here": running_total("postings", "applicant_count", "location"),
            "in_all": total_over("postings", "location"),
        }
    )
    half = col("in_all") / 2
    is_middle = half.between(col("up_to_here") - col("postings"), col("up_to_here"))
    applicants = F.sum(col("applicant_count").cast("decimal(20,0)") * col("postings"))
    places = histogram.groupBy("location").agg(
        F.sum("postings").alias("entry_level_postings"),
        F.sum("employers").alias("employers"),
        ratio(applicants, F.sum("postings")).alias("avg_applicants"),
        avg(when(is_middle, col("applicant_count"))).alias("median_applicants"),
        percent(F.sum("remote"), F.sum("postings")).alias("remote_pct"),
    )
    return places.filter(is_reportable("entry_level_postings"))


def market_summary_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise competition by seniority, work type and remote status, with every subtotal.

    `rolled_up` tells a subtotal from a null value: it adds 4 if seniority is left out, 2 for work
    type and 1 for remote status. Subtotals come from the finest cells, not from the postings.
    """
    applicants = col("applicant_count")
    views = col("listing_views")
    is_viewed = applicants.isNotNull() & (views > 0)
    cells = (
        read_tech_postings(spark, source_dir)
        .fillna({"is_remote": False})
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            count("*").alias("jobs"),
            count(applicants).alias("eligible"),
            count_if(is_ghost()).alias("ghosts"),
            exact_sum(applicants).alias("applicants"),
            exact_sum(when(is_viewed, applicants)).alias("viewed_applicants"),
            exact_sum(when(is_viewed, views)).alias("views"),
        )
    )
    measures = {
        "job_count": F.sum("jobs"),
        "with_applicants": F.sum("eligible"),
        "ghost_count": F.sum("ghosts"),
        "avg_applicants": ratio(F.sum("applicants"), F.sum("eligible")),
        "applicants_per_view": ratio(F.sum("viewed_applicants"), F.sum("views")),
    }
    cube = cells.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return cube.select("rolled_up", *CUBE_DIMENSIONS, *measures)


def role_family_accessibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare role families such as web, cloud and data by openness to newcomers and competition.

    A posting counts once in every family that has a keyword in its title.
    """
    rule = read_title_rule(spark, source_dir)
    tech = tech_postings(
        read_table(spark, source_dir, "postings"), rule, keep=[LOWERED_TITLE]
    )
    known = count_if(has_known_seniority())
    entry = count_if(is_entry_level())
    return (
        tech.withColumn("family", explode(rule.families()))
        .filter(col("family").isNotNull())
        .groupBy("family")
        .agg(
            count("*").alias("job_count"),
            known.alias("known_count"),
            entry.alias("entry_count"),
            percent(entry, known).alias("entry_pct"),
            avg(when(is_entry_level(), col("applicant_count"))).alias(
                "entry_avg_applicants"
            ),
        )
    )


def skill_demand_by_seniority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test, skill by skill, whether entry-level tech postings ask for as much as experienced ones.

    Shares are of all postings of the kind, those without skills included. Postings are counted per
    job before the join, so that repeats on the two sides never multiply.
    """
    jobs = materialize(
        read_known_seniority_postings(spark, source_dir)
        .groupBy("job_id")
        .agg(
            count_if(is_entry_level()).alias("entry"),
            count_if(~is_entry_level()).alias("experienced"),
        )
    )
    totals = jobs.agg(struct(_sum_column("entry"), _sum_column("experienced"))).scalar()
    skills = (
        lookup_join(stage_job_skills(spark, source_dir), jobs, "job_id", "inner")
        .distinct()
        .groupBy("skill_id")
        .agg(_sum_column("entry"), _sum_column("experienced"))
        .withColumn("totals", totals)
    )
    entry_pct = percent("entry", "totals.entry")
    experienced_pct = percent("experienced", "totals.experienced")
    return skills.select(
        "skill_id",
        col("entry").alias("entry_postings"),
        col("experienced").alias("experienced_postings"),
        entry_pct.alias("entry_pct"),
        experienced_pct.alias("experienced_pct"),
        ratio(entry_pct, experienced_pct).alias("entry_ratio"),
    )


def industry_accessibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare industries by tech hiring, share open to newcomers and ghost rate.

    A posting counts once in each of its industries, and under the null industry if it has none.
    """
    jobs = (
        read_tech_postings(spark, source_dir)
        .groupBy("job_id")
        .agg(
            count("*").alias("job_count"),
            count_if(has_known_seniority()).alias("known"),
            count_if(is_entry_level()).alias("entry"),
            count("applicant_count").alias("eligible"),
            count_if(is_ghost()).alias("ghosts"),
        )
    )
    industries = read_table(spark, source_dir, "job_industries")
    memberships = industries.filter(col("industry_id").isNotNull()).distinct()
    return (
        jobs.join(memberships, "job_id", "left")
        .groupBy("industry_id")
        .agg(
            _sum_column("job_count"),
            percent(F.sum("entry"), F.sum("known")).alias("entry_pct"),
            _sum_column("eligible"),
            percent(F.sum("ghosts"), F.sum("eligible")).alias("ghost_pct"),
        )
    )


def _applicant_histogram_with_employers(postings: DataFrame) -> DataFrame:
    """Per location, a row for each applicant count and one more row with its distinct `employers`.

    Two grouping sets get both from a single scan.
    """
    cells = postings.groupingSets(
        [["location", "applicant_count"], ["location", "company_name"]],
        "location",
        "applicant_count",
        "company_name",
    ).agg(count("*").alias("postings"), count_if("is_remote").alias("remote"))
    is_bin = col("applicant_count").isNotNull()
    return cells.groupBy("location", "applicant_count").agg(
        when(is_bin, F.sum("postings")).alias("postings"),
        when(is_bin, F.sum("remote")).alias("remote"),
        count("company_name").alias("employers"),
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)
