"""Level-wise (Apriori) mining of frequent itemsets of bounded size (Agrawal and Srikant, 1994).

MLlib's FP-growth has no size limit: thirty frequently co-occurring items would make it enumerate a
billion subsets. It also cannot aggregate measures other than the count.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, posexplode

from firstrung.operators.bounded import is_broadcastable
from firstrung.sinks.scratch import materialize

# Maximum number of frequent items to inline as an IN filter, which prunes infrequent items early.
_MAX_LISTED_ITEMS = 2_000


def frequent_itemsets(
    baskets: DataFrame,
    weight: str,
    min_weight: int,
    max_size: int,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Find itemsets of one to `max_size` items with a weighted support of at least `min_weight`.

    A basket's `items` must be sorted and distinct. Returns each sorted `itemset` with the sums of
    `weight` and `measures` over the baskets that contain it. Only frequent itemsets are extended,
    and only with frequent items. Candidates are partially aggregated before the shuffle.
    """
    sum_cols = [weight, *measures]
    keys = []
    levels = []
    extendable = baskets.withColumn("position", lit(-1))
    can_extend = col("next_position") > col("position")
    for size in range(1, max_size + 1):
        keys = [*keys, f"item_{size}"]
        candidates = (
            extendable.select("*", posexplode("items").alias("next_position", "item"))
            .filter(can_extend)
            .withColumnRenamed("item", keys[-1])
            .select("items", *sum_cols, *keys, col("next_position").alias("position"))
        )
        aggregated = candidates.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        frequent = aggregated.filter(col(weight) >= min_weight)
        if size < max_size:
            frequent = materialize(frequent)
            frequent_lookup = (
                broadcast(frequent) if is_broadcastable(frequent) else frequent
            )
            extendable = candidates.join(
                frequent_lookup.select(*keys), keys, "left_semi"
            )
        if size == 1:
            frequent_items = [
                row.item_1 for row in frequent.take(_MAX_LISTED_ITEMS + 1)
            ]
            if len(frequent_items) <= _MAX_LISTED_ITEMS:
                can_extend &= col("item").isin(frequent_items)
        levels.append(frequent.select(array(*keys).alias("itemset"), *sum_cols))
    return reduce(DataFrame.unionByName, levels)
