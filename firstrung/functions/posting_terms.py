"""Business rules for postings: seniority categories, ghost postings and minimum group size."""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, col, lit, regexp_extract_all, when

from firstrung.functions.columns import ColumnOrName, as_column

ENTRY = "Entry Level"
MID = "Mid Level"
SENIOR = "Senior Level"
UNKNOWN = "Unknown"

# The job board's experience labels for each seniority category. Labels must match exactly.
LEVELS_BY_SENIORITY = {
    ENTRY: ("Entry level", "Associate", "Internship"),
    MID: ("Mid-Senior level",),
    SENIOR: ("Director", "Executive"),
}
KNOWN_SENIORITIES = tuple(LEVELS_BY_SENIORITY)

# A posting still open with this many applicants is a suspected ghost (not meant to be filled).
GHOST_APPLICANTS = 50
# The job board's standard listing window.
FULL_WINDOW_DAYS = 30
# A rate based on a single posting is not meaningful for a company or location.
MIN_GROUP_POSTINGS = 2

# Word prefixes in a company name that indicate a staffing agency.
AGENCY_WORDS = ("placement", "recruit", "staffing", "talent")

# Matches '3', '3+' or '3-5' years of experience. Group 1 is the one- or two-digit lower bound.
_REQUIRED_YEARS_PATTERN = (
    r"([0-9](?<![0-9]{2})[0-9]?)(?:\+|-[0-9]+)? (?i:years of experience)"
)


def seniority_of(level: ColumnOrName) -> Column:
    """Map a raw experience label to its seniority category; 'Unknown' if blank or misspelled."""
    level = as_column(level)
    seniority = lit(UNKNOWN)
    for category, labels in LEVELS_BY_SENIORITY.items():
        seniority = when(level.isin(*labels), category).otherwise(seniority)
    return seniority


def has_seniority(seniority: str) -> Column:
    """Check whether a staged posting is in the given seniority category."""
    return col("seniority_category") == seniority


def is_entry_level() -> Column:
    """Check whether a staged posting is entry level."""
    return has_seniority(ENTRY)


def has_known_seniority() -> Column:
    """Check whether a staged posting's label maps to a known seniority category."""
    return ~has_seniority(UNKNOWN)


def has_applicant_count() -> Column:
    """Check whether a staged posting has an applicant count. About half do."""
    return col("applicant_count").isNotNull()


def is_ghost() -> Column:
    """Check whether a staged posting is a suspected ghost; null if its applicant count is null."""
    return col("applicant_count") >= GHOST_APPLICANTS


def required_years() -> Column:
    """Extract the highest years-of-experience requirement from `job_description`; null if none."""
    matches = regexp_extract_all("job_description", lit(_REQUIRED_YEARS_PATTERN), 1)
    return array_max(matches.cast("array<int>"))


def is_agency() -> Column:
    """Check whether the company name suggests a staffing agency; false for a null name."""
    pattern = f"(?i)(?<![a-z])(?:{'|'.join(AGENCY_WORDS)})"
    return col("company_name").rlike(pattern).eqNullSafe(True)


def is_reportable(posting_count: ColumnOrName) -> Column:
    """Check whether a group has enough postings to be reported."""
    return as_column(posting_count) >= MIN_GROUP_POSTINGS
