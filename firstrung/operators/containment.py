"""Set containment join without pairwise comparisons.

All prefixes of the sorted target sets are enumerated. Each superset then builds up matching prefixes
from its own items, one item per iteration, which prunes subsets that cannot lead to a target set.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, explode, lit, transform, try_element_at

from firstrung.operators.joins import size_aware_join
from firstrung.sinks.scratch import materialize


def find_contained_sets(supersets: DataFrame, target_sets: DataFrame) -> DataFrame:
    """Pair each superset (`holder`) with every non-empty target set (`subset`) it contains.

    Both inputs must have one column of distinct, sorted arrays without duplicate or null items.
    """
    target_sets = target_sets.toDF("subset")
    prefixes = transform("subset", lambda _, i: F.slice("subset", 1, i + 1))
    target_prefixes = materialize(
        target_sets.select(explode(prefixes).alias("subset")).distinct()
    )

    frontier = supersets.toDF("holder").select(
        "holder", F.slice("holder", 1, 0).alias("subset")
    )
    last_item = try_element_at("subset", lit(-1))
    remaining_items = F.filter(
        "holder", lambda item: last_item.isNull() | (item > last_item)
    )
    extensions = transform(remaining_items, lambda item: array_append("subset", item))
    levels = []
    while not levels or not frontier.isEmpty():
        candidates = frontier.withColumn("subset", explode(extensions))
        frontier = materialize(
            size_aware_join(candidates, target_prefixes, "subset", "left_semi")
        )
        levels.append(frontier)
    return size_aware_join(
        reduce(DataFrame.unionByName, levels), target_sets, "subset", "left_semi"
    )
