"""Ghost posting rates by company, with confidence intervals, and by employer type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, trim, when

from firstrung.functions.numbers import percent
from firstrung.functions.posting_terms import is_agency, is_reportable
from firstrung.operators.ranking import total_over
from firstrung.plans.warehouse.marts import count_ghosts_by_company
from firstrung.plans.warehouse.unified import read_eligible_postings
from firstrung.sinks.scratch import materialize

# Z-score for a two-sided 95% confidence interval.
_Z_SCORE = 1.96


def ghost_rate_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each company's ghost rate.

    Flags companies whose lower bound exceeds the market rate. Two ghosts out of two postings rank
    highest in the mart but are weak evidence. Uses the Wilson score interval, which remains
    reliable for small samples and at rates of 0% and 100%.
    """
    companies = materialize(
        count_ghosts_by_company(read_eligible_postings(spark, source_dir))
    )
    market_pct = companies.agg(percent(F.sum("ghosts"), F.sum("eligible"))).scalar()
    return (
        companies.filter(is_reportable("eligible"))
        .withColumns(
            {
                "lower_pct": _wilson_bound(-_Z_SCORE),
                "upper_pct": _wilson_bound(_Z_SCORE),
            }
        )
        .withColumn("is_above_market", col("lower_pct") > market_pct)
    )


def ghosts_by_employer_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare ghost posting rates between staffing agencies and direct employers.

    Agencies are identified by company name. `pct_of_ghosts` is each employer type's share of all
    suspected ghost postings.
    """
    employer_kind = (
        when(is_agency(), "agency")
        .when(trim("company_name") != "", "direct")
        .otherwise("unnamed")
    )
    has_only_ghosts = is_reportable("eligible") & (col("ghosts") == col("eligible"))
    counts_by_kind = (
        count_ghosts_by_company(read_eligible_postings(spark, source_dir))
        .groupBy(employer_kind.alias("employer_kind"))
        .agg(
            count("*").alias("companies"),
            count_if(has_only_ghosts).alias("full_ghost_companies"),
            F.sum("eligible").alias("eligible"),
            F.sum("ghosts").alias("ghosts"),
        )
    )
    return counts_by_kind.withColumns(
        {
            "ghost_pct": percent("ghosts", "eligible"),
            "pct_of_ghosts": percent("ghosts", total_over("ghosts")),
        }
    )


def _wilson_bound(z: float) -> Column:
    ghosts = col("ghosts")
    eligible = col("eligible")
    adjusted_stddev = sqrt(ghosts * (1 - ghosts / eligible) + z**2 / 4)
    return percent(ghosts + z**2 / 2 + z * adjusted_stddev, eligible + z**2)
