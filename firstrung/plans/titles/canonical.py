"""Normalization of free-text job titles to canonical roles.

Each part of a title is a role candidate. A single-word part followed by another part also yields a
candidate with the two swapped. Candidates are ranked by their corpus frequency as a whole title.

    'Acme - Sr. Engineer, Dtaa (Remote)'               raw title
    'Acme', 'Engineer', 'Dtaa Engineer', ...           role candidates
    'dataengineer'                                     best candidate's key, with typos corrected
    'Data Engineer'                                    most frequent wording for that key
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    element_at,
    flatten,
    get,
    inline_outer,
    isnull,
    lit,
    lower,
    max_by,
    nullif,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from firstrung.functions.columns import with_column_once
from firstrung.functions.numbers import sum_or_zero
from firstrung.functions.title_parts import normalize_words, title_parts
from firstrung.operators.joins import lookup_join
from firstrung.operators.ranking import deduplicate_by_key
from firstrung.operators.spelling import find_corrections
from firstrung.plans.titles.rule_review import read_distinct_titles
from firstrung.sinks.scratch import materialize
from firstrung.sources.tables import read_table

# English agent noun endings, used as a fallback when the corpus has no match for a candidate.
_AGENT_NOUN_PATTERN = r"(?:ant|er|ian|ist|or|yst)\z"
# A part that follows at least this many distinct phrases is a suffix (location, team or shift).
_MIN_PHRASES_PER_SUFFIX = 2


def canonical_job_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each distinct title to a canonical role, regardless of spelling, seniority and suffixes.

    `canonical_title` is null if the title contains no role. `role_titles` and `role_rows` count
    the distinct titles and the postings that share the role.
    """
    candidates = materialize(
        _extract_role_candidates(read_distinct_titles(spark, source_dir))
    )
    keyed_candidates = materialize(
        lookup_join(candidates, _build_role_keys(candidates), "wording")
    )
    suffixes = _find_suffixes(
        keyed_candidates, read_table(spark, source_dir, "postings")
    )
    best_candidates = materialize(_select_best_candidates(keyed_candidates, suffixes))
    roles = (
        best_candidates.groupBy("role_key", "wording")
        .agg(count("*").alias("titles"), F.sum("row_count").alias("rows"))
        .groupBy("role_key")
        .agg(
            max_by("wording", struct("rows", "wording")).alias("commonest"),
            F.sum("titles").alias("role_titles"),
            F.sum("rows").alias("role_rows"),
        )
    )
    canonical_title = nullif("commonest", lit("")).alias("canonical_title")
    return lookup_join(best_candidates, roles, "role_key").select(
        "title", canonical_title, "row_count", "role_titles", "role_rows"
    )


def _extract_role_candidates(titles: DataFrame) -> DataFrame:
    """Explode titles into candidates with adjacent parts; `wording` is '' if a title has no parts."""

    def build_part_candidates(part: Column, index: Column) -> Column:
        previous_part = get("parts", index - 1)
        next_part = get("parts", index + 1)

        def build_candidate(wording: Column, is_swapped: bool) -> Column:
            return struct(
                wording.alias("wording"),
                index.alias("place"),
                when(lit(not is_swapped), previous_part).alias("predecessor"),
                when(lit(is_swapped), next_part).alias("qualifier"),
            )

        swapped = when(~part.contains(" "), concat(next_part, lit(" "), part))
        return array(build_candidate(part, False), build_candidate(swapped, True))

    split_titles = with_column_once(titles, "parts", title_parts(col("title")))
    candidates = flatten(transform("parts", build_part_candidates))
    exploded = inline_outer(
        F.filter(candidates, lambda candidate: candidate["wording"].isNotNull())
    )
    is_whole_title = (size("parts") == 1).alias("is_whole")
    return split_titles.select("title", "row_count", is_whole_title, exploded).fillna(
        {"wording": ""}
    )


def _build_role_keys(candidates: DataFrame) -> DataFrame:
    """Compute the normalized, spell-corrected `role_key` and last word for each wording."""
    words = materialize(
        candidates.groupBy("wording")
        .agg(sum_or_zero("row_count", where=isnull("qualifier")).alias("rows"))
        .select(
            "*",
            posexplode_outer(normalize_words(col("wording"))).alias("position", "word"),
        )
    )
    word_counts = words.groupBy("word").agg(F.sum("rows").alias("rows"))
    corrected_word = struct(
        "position", coalesce("meant", "word", lit("")).alias("word")
    )
    ordered_words = sort_array(collect_list(corrected_word))["word"]
    return (
        lookup_join(words, find_corrections(word_counts), "word")
        .groupBy("wording")
        .agg(
            array_join(ordered_words, "").alias("role_key"),
            element_at(ordered_words, -1).alias("last_word"),
            (count("*") > 1).alias("is_phrase"),
        )
    )


def _find_suffixes(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    """Return lowercased non-role suffixes: city names and parts that follow multiple phrases."""
    frequent_suffixes = (
        candidates.filter(col("predecessor").contains(" "))
        .groupBy(lower("wording").alias("qualifier"))
        .agg(count_distinct(lower("predecessor")).alias("phrases"))
        .filter(col("phrases") >= _MIN_PHRASES_PER_SUFFIX)
    )
    cities = postings.select(lower(trim(substring_index("location", ",", 1))))
    return (
        frequent_suffixes.select("qualifier")
        .union(cities)
        .distinct()
        .withColumn("is_suffix", lit(True))
    )


def _select_best_candidates(candidates: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return the `role_key` and `wording` of the highest-ranked candidate for each title.

    The phrase that occurs most often as a whole title ranks first, followed by candidates with a
    role-like ending. Next, a phrase outranks a single word unless it was built from a suffix.
    """
    whole_titles = candidates.filter("is_whole")
    support = whole_titles.groupBy("role_key").agg(F.sum("row_count").alias("support"))
    last_words = whole_titles.groupBy("last_word").agg(lit(True).alias("ends_a_title"))
    enriched = candidates.withColumn("qualifier", lower("qualifier"))
    for lookup, join_key in (
        (support, "role_key"),
        (last_words, "last_word"),
        (suffixes, "qualifier"),
    ):
        enriched = lookup_join(enriched, lookup, join_key)

    sort_key = struct(
        when(col("is_phrase"), col("support")),
        coalesce("ends_a_title", col("last_word").rlike(_AGENT_NOUN_PATTERN)),
        isnull("is_suffix"),
        "is_phrase",
        "support",
        -col("place"),
    )
    scored = enriched.select(
        "title", "row_count", "role_key", "wording", sort_key.alias("merit")
    )
    return deduplicate_by_key(scored, ["title"], ["merit", "wording"]).drop("merit")
