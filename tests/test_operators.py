"""Check generic operators against brute-force results, including large-data code paths."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, lit, when

from firstrung.operators.bounded import TooManyRowsError, collect_at_most
from firstrung.operators.components import connected_components
from firstrung.operators.concurrency import run_concurrently
from firstrung.operators.itemsets import frequent_itemsets
from firstrung.operators.joins import lookup_join, size_aware_join
from firstrung.operators.linear_models import fit_least_squares, fit_logistic
from firstrung.operators.mentions import count_mentions
from firstrung.operators.raking import rake
from firstrung.operators.ranking import with_exclusive_running_total
from firstrung.session import overridden
from tests.by_hand import raked_weights
from tests.results import (
    LARGE_DATA_SETTINGS,
    SKEWED_DATA_SETTINGS,
    get_query_plan,
    collect_sorted_rows,
    get_partition_sizes,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, how):
    keys = [None, 1, 1, 1, 2, 3, 3, 4] * 5
    fact_df = spark.createDataFrame(enumerate(keys), "number int, key int").repartition(
        5
    )
    lookup_df = spark.createDataFrame(
        [(None, 0), (1, 10), (1, 11), (2, 20)], "key int, value int"
    )
    assert collect_sorted_rows(
        lookup_join(fact_df, lookup_df, "key", how)
    ) == collect_sorted_rows(fact_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_spreads_skewed_key_across_partitions(spark, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("key")
    skewed_df = spark.range(120_000, numPartitions=32).select("id", key)
    with overridden(spark, SKEWED_DATA_SETTINGS):
        assert (
            max(
                get_partition_sizes(
                    lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
                )
            )
            < 120_000 / 10
        )


@pytest.mark.parametrize("edges_per_chunk", [10, 1000])
def test_connected_components_labels_chain_star_and_pair(spark, edges_per_chunk):
    chain = [*range(-60, 0), *Random(0).sample(range(60), 60)]
    star = [(560, leaf) for leaf in range(500, 560)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (2**62, 900),
        (900, 2**62),
        (999, 999),
        (1, None),
    ]
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}
    with overridden(spark, LARGE_DATA_SETTINGS | small_batch_settings):
        edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
        labels_df = connected_components(edges_df, edges_per_chunk)
    min_id_by_node = dict.fromkeys(chain, -60) | dict.fromkeys(range(500, 561), 500)
    assert collect_sorted_rows(labels_df) == sorted(
        (min_id_by_node | {900: 900, 2**62: 900}).items()
    )


def test_frequent_itemsets_respects_max_size(spark):
    rng = Random(0)
    baskets = [
        (sorted(rng.sample("abcdefg", size % 7)), 1 + size % 3) for size in range(60)
    ]
    weights = Counter()
    for items, weight in baskets:
        for size in (1, 2, 3):
            weights.update(dict.fromkeys(combinations(items, size), weight))

    baskets_df = spark.createDataFrame(baskets, "items array<string>, weight int")
    itemsets_df = frequent_itemsets(baskets_df, "weight", min_weight=18, max_size=3)
    expected = sorted(
        (list(items), total) for items, total in weights.items() if total >= 18
    )
    assert collect_sorted_rows(itemsets_df) == expected
    assert 0 < sum(len(items) == 3 for items, _ in expected) < 35


def test_count_mentions_counts_each_text_once_per_term(spark):
    texts = ["ruby on rails, ruby", "x" * 30_000 + "rails", "café", "café", "", None]
    terms = [
        "ruby",
        "ruby on rails",
        "rails",
        "é",
        "s",
        *(f"rubber {n}" for n in range(500)),
    ]
    mentions_df = count_mentions(
        spark.createDataFrame(zip(texts), "body string"),
        col("body"),
        spark.createDataFrame(zip(terms), "term string"),
        by=[],
    )
    assert dict(collect_sorted_rows(mentions_df)) == {
        None: 6,
        "ruby": 1,
        "ruby on rails": 1,
        "rails": 2,
        "é": 2,
        "s": 2,
    }
    assert "EvalPython" not in get_query_plan(mentions_df)


def test_exclusive_running_total_carries_across_ranges(spark):
    numbers_df = spark.range(-200_000, 200_000, 25_000).withColumn(
        "key", col("id") % 2 == 0
    )
    totals_df = with_exclusive_running_total(numbers_df, "before", lit(3), "id", "key")
    assert [
        total for _, total in collect_sorted_rows(totals_df, "id", "before")
    ] == list(range(0, 48, 3))


def test_raking_alternates_row_and_column_scaling(spark):
    counts = {(1, "a", "x"): 9, (1, "a", "y"): 1, (1, "b", "y"): 4, (2, "a", "z"): 2}
    counts |= {(2, "b", "x"): 1, (2, "c", "x"): 3, (2, "c", "y"): 8, (2, "c", "z"): 1}
    cells_df = spark.createDataFrame(
        [(*cell, count) for cell, count in counts.items()],
        "year int, r string, c string, n int",
    )
    raked_df = rake(cells_df, "year", "r", "c", ["x", "y", "z"], "n", 3)
    weights = {row[:3]: row[-1] for row in collect_sorted_rows(raked_df)}
    assert weights == pytest.approx(raked_weights(counts, passes=3))


def test_linear_models_recover_true_coefficients(spark):
    x = (col("id") % 21 - 10) / 5
    flag = col("id") % 2 == 0
    linear_predictor = 0.5 + 1.5 * x - 2 * flag.cast("int")
    probability = 1 / (1 + exp(-linear_predictor))
    train_df = spark.range(42_000).withColumn(
        "happened", col("id") / 42_000 < probability
    )
    features = [x, flag, lit(1)]

    errors_df = train_df.limit(42).select(
        (
            fit_least_squares(train_df, features, linear_predictor) - linear_predictor
        ).alias("linear"),
        (fit_logistic(train_df, features, col("happened")) - probability).alias(
            "logistic"
        ),
    )
    assert np.abs(collect_sorted_rows(errors_df)).max() < 0.005


def test_least_squares_handles_small_scale_and_high_cardinality_features(spark):
    x = col("id") % 7 / 200
    y = col("id") % 1_000
    z = floor(col("id") / 1_000)
    target = 100 * x + y / 100 - z / 50
    train_df = spark.range(300_000)
    error = F.abs(fit_least_squares(train_df, [x, y, z], target) - target)
    assert train_df.agg(F.max(error)).first()[0] < 0.05


def test_logistic_fit_stays_finite_under_perfect_separation(spark):
    train_df, x = spark.range(-300, 300), col("id")
    predictions = collect_sorted_rows(
        train_df.select(x, fit_logistic(train_df, [x], x >= 0))
    )
    assert all(
        0 <= probability <= 1 and (probability > 0.5) == (value >= 0)
        for value, probability in predictions
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(TooManyRowsError, match="at most 3 numbers"):
        collect_at_most(spark.range(4), 3, "numbers")


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_size_aware_join_broadcasts_only_within_size_limit(
    spark, max_bytes, is_broadcast
):
    with overridden(spark, LARGE_DATA_SETTINGS):
        joined_df = size_aware_join(
            spark.range(1000), spark.range(100), "id", "inner", max_bytes
        )
        assert joined_df.count() == 100
        assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
