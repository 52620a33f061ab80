"""Allow or block pages by URL using a manually curated list, falling back to mined rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    struct,
    when,
)

from firstrung.llm.text import all_columns, unique_column_name
from firstrung.llm.url_rules import host_of, match_rules, path_of
from firstrung.operators.joins import size_aware_join
from firstrung.sinks.scratch import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for a host and its subdomains, limited to the `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Check whether the rule matches a URL with this host and path."""
        return concat(lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
    url: str = "url",
) -> DataFrame:
    """Add each page's `host`, `path`, listed `rule`, `mined_rule`, `confidence` and `verdict`.

    The longest matching listed rule takes precedence, with ties broken by list order. If none
    matches, a page is blocked if it matches a rule from `url_rules.mine_rules`, and allowed
    otherwise.

    A null URL, or one without `://`, gets an empty host and path and is allowed. All rows are
    preserved, including duplicates, and URLs are never truncated. Existing columns with any of the
    six output names are overwritten. Empty input produces empty output.
    """
    join_key = unique_column_name(pages, "covered_url")
    match_col = unique_column_name(pages, "finding")
    matches = match_rules(pages, mined_rules, url).select(
        "url", struct("tokens", "confidence")
    )
    keyed = pages.withColumn(join_key, col(url))
    joined = size_aware_join(
        keyed, materialize(matches.toDF(join_key, match_col)), join_key, "left"
    )

    host, path = host_of(url), path_of(url)
    sorted_rules = sorted(listed_rules, key=lambda rule: -len(str(rule)))
    null_rule = lit(None).cast("string")
    mined_verdict = when(isnull(match_col), ALLOW).otherwise(BLOCK)
    rule_names = [when(rule.fits(host, path), str(rule)) for rule in sorted_rules]
    verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    output_columns = {
        "host": host,
        "path": path,
        "rule": coalesce(*rule_names, null_rule),
        "verdict": coalesce(*verdicts, mined_verdict),
        "mined_rule": array_join(col(match_col)["tokens"], " "),
        "confidence": col(match_col)["confidence"],
    }
    return (
        joined.select(*all_columns(pages), match_col)
        .withColumns(output_columns)
        .drop(match_col)
    )
