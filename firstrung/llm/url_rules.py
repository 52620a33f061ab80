"""Mine URL token association rules that predict bad pages, and match URLs against them."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    forall,
    lit,
    lower,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from firstrung.functions.columns import ColumnOrName
from firstrung.functions.text import or_blank
from firstrung.llm.text import lower_ascii
from firstrung.operators.joins import size_aware_join
from firstrung.sinks.scratch import materialize
from firstrung.sinks.tables import get_shuffle_partitions

MIN_SUPPORT = 0.001
MIN_EXAMPLES = 10
MIN_CONFIDENCE = 0.8

_RULE_SCHEMA = """
    tokens array<string>, anchor string, support bigint, confidence double,
    alternatives array<array<string>>
"""
# The basket item that represents the label. It cannot collide with a URL token.
_BAD_LABEL = "bad"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_WORD = r"[\p{L}\p{N}]+"


def host_of(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; '' if absent."""
    return lower_ascii(regexp_extract(or_blank(url), _HOST_PATH_QUERY, 1))


def path_of(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; '' if there is no host."""
    return regexp_extract(or_blank(url), _HOST_PATH_QUERY, 2)


def url_tokens(url: ColumnOrName) -> Column:
    """Tokenize a URL into host, host and path words, and parameter names, prefixed by type."""
    query = regexp_extract(or_blank(url), _HOST_PATH_QUERY, 3)

    def extract_tokens(prefix: str, part: Column, pattern: str) -> Column:
        matches = regexp_extract_all(lower(part), lit(pattern), 0)
        return transform(
            array_distinct(matches), lambda token: concat(lit(prefix), token)
        )

    return concat(
        extract_tokens("host:", host_of(url), "(?s).+"),
        extract_tokens("site:", host_of(url), _WORD),
        extract_tokens("path:", path_of(url), _WORD),
        extract_tokens("query:", query, "(?<=[?&])[^=&]+"),
    )


def mine_rules(
    examples: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_examples: int = MIN_EXAMPLES,
    url: str = "url",
    is_bad: str = "is_bad",
) -> DataFrame:
    """Run FP-growth on all examples to mine rules like "a URL with all these `tokens` is bad".

    A rule's `support` is the number of bad examples it matches. It must reach both `min_examples`
    and the fraction `min_support` of all examples. Its `confidence` is the fraction of matching
    examples that are bad. Supersets of another rule are pruned. The `anchor` is its rarest token.

    Tokens that occur in exactly the same examples produce equivalent rules, which are merged into
    one row: for each of its `tokens`, `alternatives` lists that token, then its equivalents.

    FP-growth enumerates every frequent itemset, so its cost doubles with each additional token
    shared by many URLs. Increase `min_support` if the URLs are long and very similar.

    Examples are deduplicated by URL and label, so repeating a URL cannot create a rule. Null URLs
    and labels are ignored, and empty input produces no rules.
    """
    spark = examples.sparkSession
    labelled = examples.select(
        col(url).alias("url"), col(is_bad).cast("boolean").alias("bad")
    )
    labelled = materialize(
        labelled.dropna().distinct().withColumn("tokens", url_tokens("url"))
    )
    num_examples = labelled.count()
    min_count = max(min_examples, math.ceil(min_support * num_examples), 1)
    if num_examples < min_count:
        return spark.createDataFrame([], _RULE_SCHEMA)

    # Subtract 0.5 so that rounding cannot raise the support threshold.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_examples,
        numPartitions=get_shuffle_partitions(spark),
    )
    token_groups = materialize(_group_equivalent_tokens(labelled, min_count))
    freq_itemsets = fp_growth.fit(
        materialize(_build_baskets(labelled, token_groups))
    ).freqItemsets
    itemsets = materialize(
        freq_itemsets.select(sort_array("items").alias("tokens"), "freq")
    )
    rules = materialize(
        _add_anchors(_select_confident_rules(itemsets, min_confidence), token_groups)
    )

    supersets = _matches(rules.select(col("tokens").alias("held")), rules)
    supersets = (
        supersets.filter(size("tokens") < size("held")).select("held").toDF("tokens")
    )
    return materialize(rules.join(supersets, "tokens", "left_anti"))


def match_rules(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Return each distinct matched `url` with `tokens` and `confidence` of its most confident rule.

    `tokens` contains the rule's alternatives that actually appear in the URL.
    """
    token_groups = rules.select(explode("alternatives").alias("members")).distinct()
    token_lookup = token_groups.select(col("members")[0], explode("members")).toDF(
        "leader", "token"
    )
    occurrences = urls.select(col(url), explode(url_tokens(url))).toDF("url", "token")
    token_sets = (
        size_aware_join(occurrences, materialize(token_lookup), "token", "inner")
        .groupBy("url", "leader")
        .agg(F.max("token").alias("token"))
        .groupBy("url")
        .agg(map_from_entries(collect_list(struct("leader", "token"))).alias("own"))
        .withColumn("held", map_keys("own"))
    )
    matched_tokens = sort_array(
        transform("tokens", lambda canonical: col("own")[canonical])
    )
    best_rule = F.max(struct("confidence", "support", "tokens"))
    matched = (
        _matches(token_sets, rules).withColumn("tokens", matched_tokens).groupBy("url")
    )
    return matched.agg(
        best_rule["tokens"].alias("tokens"), best_rule["confidence"].alias("confidence")
    )


def _matches(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's `held` array.

    The rules act as an inverted index keyed by anchor, so a row is only compared with rules whose
    rarest token it contains.
    """
    probes = token_sets.withColumn("anchor", explode("held"))
    has_all_tokens = forall("tokens", lambda token: array_contains("held", token))
    return size_aware_join(
        probes, rules.drop("alternatives"), "anchor", "inner"
    ).filter(has_all_tokens)


def _explode_tokens(labelled: DataFrame) -> DataFrame:
    return labelled.select(
        xxhash64("url", "bad").alias("example"), explode("tokens").alias("token")
    )


def _group_equivalent_tokens(labelled: DataFrame, min_count: int) -> DataFrame:
    """Group frequent tokens that occur in exactly the same examples into one `members` array.

    Only the smallest `token` of each group is mined, since each extra one doubles the itemsets.
    """
    return (
        _explode_tokens(labelled)
        .groupBy("token")
        .agg(count("*").alias("freq"), bit_xor("example").alias("examples"))
        .filter(col("freq") >= min_count)
        .groupBy("freq", "examples")
        .agg(
            F.min("token").alias("token"),
            sort_array(collect_list("token")).alias("members"),
        )
        .drop("examples")
    )


def _build_baskets(labelled: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Build a basket per example from its label and one token for each group it contains."""
    labels = labelled.select(when(col("bad"), _BAD_LABEL), xxhash64("url", "bad"))
    items = size_aware_join(
        _explode_tokens(labelled), token_groups.select("token"), "token", "left_semi"
    )
    return (
        items.union(labels).groupBy("example").agg(collect_set("token").alias("items"))
    )


def _select_confident_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    bad_url_itemsets = itemsets.filter(array_contains("tokens", _BAD_LABEL)).select(
        array_remove("tokens", _BAD_LABEL).alias("tokens"), col("freq").alias("support")
    )
    return (
        bad_url_itemsets.join(itemsets, "tokens")
        .select("tokens", "support", (col("support") / col("freq")).alias("confidence"))
        .filter(col("confidence") >= min_confidence)
    )


def _add_anchors(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    return (
        rules.withColumn("token", explode("tokens"))
        .join(token_groups, "token")
        .groupBy("tokens", "support", "confidence")
        .agg(
            F.min(struct("freq", "token"))["token"].alias("anchor"),
            sort_array(collect_list("members")).alias("alternatives"),
        )
        .select("tokens", "anchor", "support", "confidence", "alternatives")
    )
