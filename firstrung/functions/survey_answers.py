"""Column expressions for parsing developer survey answers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    col,
    concat_ws,
    lit,
    split,
    transform,
    trim,
    when,
)

from firstrung.functions.columns import ColumnOrName, as_column, string_array
from firstrung.functions.text import or_blank

# The occupation answer that identifies a professional developer.
PROFESSIONAL = "I am a developer by profession"
# Values, besides null, that indicate a skipped question.
NO_ANSWER = ("", "NA")

# Minimum years of professional coding for each experience band.
_MIN_YEARS_BY_BAND = {"0-2": 0, "3-5": 3, "6-10": 6, "11+": 11}
_UNKNOWN_BAND = "unknown"
EXPERIENCE_BANDS = (*_MIN_YEARS_BY_BAND, _UNKNOWN_BAND)


def is_professional() -> Column:
    """Check whether a respondent is a professional developer."""
    return col("main_branch") == PROFESSIONAL


def uses_ai() -> Column:
    """Check whether a respondent currently uses AI tools."""
    return col("ai_select").eqNullSafe("Yes")


def is_answered(answer: ColumnOrName) -> Column:
    """Check whether a question was answered; never null."""
    answer = as_column(answer)
    return answer.isNotNull() & ~answer.isin(*NO_ANSWER)


def list_entries(answer: ColumnOrName) -> Column:
    """Split a ';'-delimited answer into distinct, trimmed entries; empty if there are none."""
    entries = transform(split(or_blank(answer), ";"), lambda entry: trim(entry))
    return array_except(entries, string_array(NO_ANSWER))


def technologies() -> Column:
    """Return the distinct languages and web frameworks that a respondent has worked with."""
    return list_entries(
        concat_ws(";", "language_have_worked_with", "webframe_have_worked_with")
    )


def professional_years() -> Column:
    """Parse a respondent's years of professional coding; null if missing or invalid."""
    answer = col("years_code_pro")
    return (
        when(answer == "Under 1", 0)
        .when(answer == "Over 50", 51)
        .when(answer.rlike(r"\A[0-9]{1,2}\z"), answer.try_cast("int"))
    )


def experience_band() -> Column:
    """Bucket a respondent's years of professional coding into one of `EXPERIENCE_BANDS`."""
    years = professional_years()
    band = lit(_UNKNOWN_BAND)
    for label, min_years in _MIN_YEARS_BY_BAND.items():
        band = when(years >= min_years, label).otherwise(band)
    return band
