"""Column expressions for splitting a job title into candidate role names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    flatten,
    lower,
    map_from_arrays,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
)

from firstrung.functions.columns import string_array
from firstrung.functions.text import words

# Modifiers that affect only seniority. 'Chief ... Officer' and 'Lead Generation' are roles.
_SENIORITY_WORDS = (
    "associate",
    "chief(?!.* officer)",
    "entry[ -]level",
    "graduate",
    "head",
    "intern",
    "jr",
    "junior",
    "lead(?! gen)",
    "mid[ -]level",
    "principal",
    "senior",
    "sr",
    "staff",
    "trainee",
)
_GRADES = ("i{1,3}", "iv", "[1-5]", "intern", "jr", "junior", "senior", "sr", "trainee")
# Employment terms, which may appear before or after the role.
_WORK_TERMS = ("full.time", "hybrid", "on.?site", "part.time", "remote", "urgent")
# Stripped only as suffixes. As prefixes they are part of the role, as in 'Contract Manager'.
_TRAILING_WORK_TERMS = ("contract",)

# Abbreviations and their expansions.
_ABBREVIATIONS = {
    "admin": "administrator",
    "asst": "assistant",
    "dba": "database administrator",
    "dev": "developer",
    "dotnet": "net",
    "eng": "engineer",
    "engr": "engineer",
    "golang": "go",
    "mgr": "manager",
    "ml": "machine learning",
    "programmer": "developer",
    "rn": "registered nurse",
    "sre": "site reliability engineer",
    "swe": "software engineer",
}
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"

_ANNOTATIONS = r'\([^()]*+\)|\[[^\[\]]*+\]|"[^"]*+"|(?<![\p{L}])#[0-9]++'
_SEPARATORS = r"\s[-/]\s|[,;:|–—]"
_NON_WORD_CHARS = r"[^\p{L}\p{M}\p{N}+#.&/'-]++"
# A word followed by 'of' is part of the role, as in 'Head of Sales'.
_PREFIX_PATTERN = (
    rf"(?i)\A(?:(?:{'|'.join(_SENIORITY_WORDS + _WORK_TERMS)})(?! of )(?:\. ?| |\z))++"
)
_SUFFIX_TERMS = "|".join(_GRADES + _WORK_TERMS + _TRAILING_WORK_TERMS)
_SUFFIX_PATTERN = rf"(?i)(?:(?:\A| )(?:level )?(?:{_SUFFIX_TERMS})\.?(?= |\z))++\z"


def title_parts(title: Column) -> Column:
    """Split a title on separators, stripping seniority, employment terms and annotations."""

    def strip_modifiers(part: Column) -> Column:
        cleaned = trim(regexp_replace(part, _NON_WORD_CHARS, " "))
        return regexp_replace(
            regexp_replace(cleaned, _PREFIX_PATTERN, ""), _SUFFIX_PATTERN, ""
        )

    parts = transform(
        split(regexp_replace(title, _ANNOTATIONS, " "), _SEPARATORS), strip_modifiers
    )
    return F.filter(parts, lambda part: part.rlike(r"\p{L}"))


def normalize_words(text: Column) -> Column:
    """Tokenize text into lowercase words, removing accents and expanding abbreviations."""
    expansions = map_from_arrays(
        string_array(_ABBREVIATIONS), string_array(_ABBREVIATIONS.values())
    )
    tokens = words(translate(lower(text), _ACCENTED, _UNACCENTED))
    expanded = transform(
        tokens, lambda word: split(coalesce(expansions[word], word), " ")
    )
    return flatten(expanded)
