"""Cluster near-duplicate documents by SimHash, using meet-in-the-middle Hamming ball hashing.

Two fingerprints within an even Hamming distance 2h share a variant at most h bit flips from each.
Each fingerprint is therefore exploded into its Hamming ball, with the variant as the join key.

An odd distance 2h + 1 has no midpoint, so one side needs an extra flip. Of 2h + 1 differing bits,
at least h + 1 are set in the same fingerprint, so the outer shell only needs variants that clear
bits. At distance 3 this gives about 565 variants instead of 2,081 without missing any pairs.

Exact duplicates share a fingerprint, which is exploded only once. Each variant therefore matches
at most one ball of fingerprints regardless of the number of duplicates, so there are no hot keys.
"""

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    pmod,
    size,
    split,
    transform,
    xxhash64,
)

from firstrung.functions.columns import with_column_once
from firstrung.functions.text import or_blank
from firstrung.llm.simhash import simhash
from firstrung.llm.text import (
    all_columns,
    document_key,
    let,
    lower_ascii,
    unique_column_name,
    words,
)
from firstrung.operators.components import connected_components
from firstrung.operators.joins import lookup_join, size_aware_join
from firstrung.sinks.scratch import materialize, workspace
from firstrung.sinks.tables import get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Beyond this distance a fingerprint has over ten thousand variants.
LARGEST_DISTANCE = 5
# Variants are shuffled in this many passes, so only one pass's shuffle data is on disk at a time.
WAVES = 3
# Keeps each task's join hash table at about 100 MB.
_BALL_VARIANTS_PER_TASK = 1_000_000


def near_duplicate_groups(
    documents_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's `doc_id`, 64-bit `fingerprint` and the `component_id` of its group.

    Features are the shingles of the full text after ASCII lower-casing, including repeats; a text
    shorter than `shingle_words` is a single shingle. Fingerprints within `max_distance` bits share
    an edge, and each group is a connected component, labelled with its smallest document id.

    Null, empty and blank texts have fingerprint 0 and are matched normally. All rows are returned,
    including duplicates. Rows with a null id are matched too, and `component_id` is null only if no
    member has an id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    with workspace(documents_df.sparkSession) as store:
        fingerprints_df = store(
            _compute_fingerprints(documents_df, col(doc_id), text, shingle_words)
        )
        labelled_df = lookup_join(
            fingerprints_df,
            _find_group_representatives(fingerprints_df, max_distance),
            "fingerprint",
        )
        groups_df = materialize(labelled_df.select("member", "fingerprint", "first"))
    return groups_df.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the smallest id is kept (nulls last). Ties on id and text are broken arbitrarily.
    """
    key_col = unique_column_name(documents_df, "document")
    member_key = document_key(doc_id, text)
    with workspace(documents_df.sparkSession) as store:
        fingerprints_df = store(
            _compute_fingerprints(documents_df, member_key, text, shingle_words)
        )
        duplicate_keys_df = materialize(
            lookup_join(
                fingerprints_df,
                _find_group_representatives(fingerprints_df, max_distance),
                "fingerprint",
            )
            .groupBy(
                col("member").alias(key_col),
                (col("member") == col("first")).alias("stays"),
            )
            .count()
            .filter(~col("stays") | (col("count") > 1))
        )
    keyed_df = documents_df.withColumn(key_col, member_key)
    unique_df = size_aware_join(
        keyed_df, duplicate_keys_df.select(key_col), key_col, "left_anti"
    )
    exact_duplicates_df = size_aware_join(
        keyed_df,
        duplicate_keys_df.filter("stays").select(key_col),
        key_col,
        "left_semi",
    )
    return unique_df.union(exact_duplicates_df.dropDuplicates([key_col])).select(
        all_columns(documents_df)
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all distinct fingerprints within `max_distance` bits.

    A fingerprint that emits a variant is within range of every fingerprint whose Hamming ball
    contains that variant, so it is paired only with the smallest of them instead of with all.
    """
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {LARGEST_DISTANCE}")
    spark = fingerprints_df.sparkSession
    radius = max_distance // 2
    fingerprint = col("fingerprint")
    mask = col("mask")
    num_ball_variants = fingerprints_df.count() * sum(
        math.comb(64, flips) for flips in range(radius + 1)
    )
    num_partitions = max(
        get_shuffle_partitions(spark),
        num_ball_variants // (WAVES * _BALL_VARIANTS_PER_TASK),
    )
    # Each fingerprint explodes into hundreds of rows, so even small inputs need full parallelism.
    repartitioned_df = fingerprints_df.select(fingerprint).repartition(
        num_partitions, fingerprint
    )

    def explode_variants(flip_counts: range, condition: Column) -> DataFrame:
        masked_df = repartitioned_df.select(
            fingerprint, explode(_bit_flip_masks(flip_counts)).alias("mask")
        ).filter(condition)
        return masked_df.select(
            fingerprint.bitwiseXOR(mask).alias("variant"), fingerprint
        )

    variants_df = ball_df = explode_variants(range(radius + 1), lit(True))
    if max_distance % 2:
        variants_df = ball_df.union(
            explode_variants(
                range(radius + 1, radius + 2), fingerprint.bitwiseAND(mask) == mask
            )
        )

    def find_candidate_pairs(pass_index: int) -> DataFrame:
        is_in_pass = pmod(xxhash64("variant"), lit(WAVES)) == pass_index
        build_df, probe_df = (
            df.filter(is_in_pass).repartition(num_partitions, "variant")
            for df in (ball_df, variants_df)
        )
        min_fingerprints_df = build_df.groupBy("variant").agg(
            F.min(fingerprint).alias("a")
        )
        joined_df = probe_df.join(min_fingerprints_df.hint("shuffle_hash"), "variant")
        return joined_df.filter(fingerprint != col("a")).select(
            "a", fingerprint.alias("b")
        )

    with workspace(spark) as store:
        pairs_df = reduce(
            DataFrame.union,
            (store(find_candidate_pairs(pass_index)) for pass_index in range(WAVES)),
        )
        is_within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
        return materialize(pairs_df.distinct().filter(is_within_distance))


def _compute_fingerprints(
    documents_df: DataFrame, member_key: Column, text: str, shingle_words: int
) -> DataFrame:
    def hash_shingles(all_words: Column) -> Column:
        def hash_shingle(_: Column, start: Column) -> Column:
            shingle = (
                get(all_words, start + offset) for offset in range(shingle_words)
            )
            return xxhash64(concat_ws(" ", *shingle))

        num_shingles = greatest(size(all_words) - (shingle_words - 1), lit(1))
        return transform(F.slice(all_words, 1, num_shingles), hash_shingle)

    texts_df = documents_df.select(
        member_key.alias("member"), lower_ascii(or_blank(text)).alias("text")
    )
    hashed_df = with_column_once(texts_df, "hashes", let(words("text"), hash_shingles))
    fingerprint = simhash(documents_df.sparkSession, col("hashes"))
    return hashed_df.select("member", fingerprint.alias("fingerprint"))


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to the smallest `member` of its group, as `first`."""
    with workspace(fingerprints_df.sparkSession) as store:
        distinct_df = store(
            fingerprints_df.groupBy("fingerprint").agg(F.min("member").alias("member"))
        )
        edges_df = find_near_duplicate_pairs(distinct_df, max_distance)
        components_df = connected_components(edges_df).toDF("fingerprint", "group")
        grouped_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "group", coalesce("group", "fingerprint")
        )
        representatives_df = grouped_df.groupBy("group").agg(
            F.min("member").alias("first")
        )
        return materialize(
            lookup_join(grouped_df, representatives_df, "group").select(
                "fingerprint", "first"
            )
        )


def _bit_flip_masks(flip_counts: range) -> Column:
    """Return an array of all 64-bit masks whose number of set bits is in `flip_counts`."""
    bit_values = [*(1 << bit for bit in range(63)), -(1 << 63)]
    masks = (
        sum(bits) for count in flip_counts for bits in combinations(bit_values, count)
    )
    return split(lit(",".join(map(str, masks))), ",").cast("array<bigint>")
