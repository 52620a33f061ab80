"""Keyword rule for classifying job titles as tech or non-tech.

A title is tech if, lowercased and untrimmed, it contains at least one include keyword and no
exclude keyword as a literal substring. The keywords are configuration, so they are read once and
compiled into a column expression that runs in the scan stage, with no join or shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, when

from firstrung.functions.columns import sql_string, string_array, with_column_once
from firstrung.functions.text import or_blank

INCLUDE = "include"
EXCLUDE = "exclude"
LOWERED_TITLE = "lowered_title"


class Keyword(NamedTuple):
    """One row of the rule's configuration."""

    keyword: str
    effect: str
    family: str


def with_lowered_title(df: DataFrame) -> DataFrame:
    """Add the lowercased `title` column used by `TitleRule`, replacing null with ''.

    Avoiding null checks halves the size of the rule's generated code, keeping it within the JVM's
    8,000-byte limit for JIT compilation. Larger methods are interpreted.
    """
    return with_column_once(df, LOWERED_TITLE, lower(or_blank("title")))


@dataclass(frozen=True)
class TitleRule:
    """Title classification expressions. Apply `with_lowered_title` to the DataFrame first."""

    keywords: tuple[Keyword, ...]

    def is_tech(self) -> Column:
        """Check whether the title is a tech title; never null."""
        return expr(f"{self._matches(INCLUDE)} AND NOT {self._matches(EXCLUDE)}")

    def verdict(self) -> Column:
        """Classify as 'no_match' (no include keyword), 'excluded' (exclude keyword) or 'tech'."""
        return (
            when(~expr(self._matches(INCLUDE)), "no_match")
            .when(expr(self._matches(EXCLUDE)), "excluded")
            .otherwise("tech")
        )

    def hits(self, effect: str) -> Column:
        """Return the matching keywords with the given effect, in code point order."""
        return F.filter(
            string_array(self._texts(effect)),
            lambda keyword: col(LOWERED_TITLE).contains(keyword),
        )

    def families(self) -> Column:
        """Return an array with one element per family: its name if the title matches, else null."""
        keywords_by_family = defaultdict(list)
        for keyword, effect, family in self.keywords:
            if effect == INCLUDE:
                keywords_by_family[family].append(keyword)
        elements_sql = ", ".join(
            f"if({_contains_any(keywords)}, {sql_string(family)}, NULL)"
            for family, keywords in keywords_by_family.items()
        )
        return expr(f"CAST(array({elements_sql}) AS ARRAY<STRING>)")

    def _texts(self, effect: str) -> list[str]:
        return sorted(
            {entry.keyword for entry in self.keywords if entry.effect == effect}
        )

    def _matches(self, effect: str) -> str:
        return _contains_any(self._texts(effect))


def _contains_any(keywords: Iterable[str]) -> str:
    """Build a SQL predicate that is true if the title contains any of the keywords.

    Most keywords end in one of a few words, such as 'engineer'. Checking for that word first
    short-circuits the whole group in one search, which matters because most titles match nothing.
    """
    by_last_word = defaultdict(list)
    for keyword in keywords:
        by_last_word[keyword.rpartition(" ")[2]].append(keyword)

    predicates = []
    for last_word, group in sorted(
        by_last_word.items(), key=lambda item: -len(item[1])
    ):
        group_sql = " OR ".join(map(_contains, group))
        is_shared = len(group) > 1
        predicates.append(
            f"{_contains(last_word)} AND ({group_sql})" if is_shared else group_sql
        )
    return f"({' OR '.join(predicates) or 'false'})"


def _contains(text: str) -> str:
    return f"contains({LOWERED_TITLE}, {sql_string(text)})"
