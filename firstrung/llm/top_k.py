"""Exact top-k search by inner product, using the three-phase uniform threshold (TPUT) protocol.

The dimensions are split into m slices. Each slice yields a list of partial scores per query, and
the full score is the sum over the lists (Cao and Wang, "Efficient Top-K Query Calculation in
Distributed Networks", 2004). The lists are sharded by candidate.

1. Each shard returns the heads (top entries) of its lists. Their k-th best score is the cutoff, a
   lower bound on the true k-th best score.
2. The cutoff is sent to all shards. A candidate that reaches it must score at least cutoff / m in
   some list, so the shards return the entries that meet this uniform threshold. Candidates reported
   by every list can raise the cutoff; those whose upper bound then falls below it are pruned.
3. The shards compute exact scores for the remaining candidates.

Partial scores can be negative, so a partial sum is not a lower bound. Each shard therefore computes
full scores for its list heads before returning them. The cutoff includes the tie-breaking id, so a
query collects only k candidates even if all of them tie. Queries are grouped into blocks, and a
task holds one tile: one query block and one candidate shard, both of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    concat,
    dense_rank,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from firstrung.functions.columns import ColumnOrName
from firstrung.llm.tasks import configure_worker_import_path
from firstrung.sinks.scratch import materialize, workspace
from firstrung.sinks.tables import get_shuffle_partitions

# More lists lower the threshold, so fewer entries are pruned.
NUM_LISTS = 2
# Candidates per shard; reduced if their total component count would exceed `_SHARD_COMPONENTS`.
SHARD_VECTORS = 2**14
# Below this squared norm, all scores, thresholds and bounds fit in 64 bits.
MAX_SQUARED_NORM = 2.0**61

_SHARD_COMPONENTS = 2**21
# Ratio of shard size to block size. Keeps the output manageable even if a task emits a whole tile.
_BLOCKS_PER_SHARD = 8
_SCORES_PER_BATCH = 2**20
_NO_SCORE = -(2**62)


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or not finite."""
    doubles = transform(vector, lambda x: x.cast("double"))
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "vector",
    lists: int = NUM_LISTS,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Ids and components are integers. A query never matches the candidate with the same id, and ties
    go to the smaller id. Shorter vectors are zero-padded. Rows are dropped if the id, the vector or
    a component is null, or if the squared norm is at least `MAX_SQUARED_NORM`. Rows are
    deduplicated by id, keeping the smallest vector. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be positive")
    spark = queries.sparkSession
    configure_worker_import_path(spark)
    with workspace(spark) as store:
        queries = store(
            _clean_vectors(queries, vec_id, vector).toDF("query_id", "vector")
        )
        candidates = store(
            _limit_duplicate_vectors(_clean_vectors(candidates, vec_id, vector), k + 1)
        )
        grid = _Grid.over(queries, candidates, shard_vectors)

        list_heads = grid.run(
            partial(_scan_list_heads, k, lists), grid.to_every_shard(queries)
        )
        top_scores = store(_rank_top_k(_explode_scores(list_heads, col("entries")), k))

        with_cutoff = grid.to_every_shard(
            queries.join(_get_cutoffs(top_scores, k), "query_id", "left")
        )
        above_threshold = store(
            grid.run(partial(_scan_above_threshold, lists), with_cutoff)
        )
        exact_scores = _explode_scores(
            above_threshold, F.filter("entries", lambda entry: entry["is_exact"])
        )
        top_scores = store(_rank_top_k(top_scores.drop("rank").union(exact_scores), k))

        remaining = (
            above_threshold.join(_get_cutoffs(top_scores, k), "query_id", "left")
            .select(
                "query_id",
                "shard",
                F.filter("entries", _needs_exact_score)["vec_id"].alias("vec_ids"),
            )
            .filter(F.size("vec_ids") > 0)
            .join(queries, "query_id")
        )
        resolved = _explode_scores(
            grid.run(partial(_compute_exact_scores, k), remaining), col("entries")
        )
        return materialize(_rank_top_k(top_scores.drop("rank").union(resolved), k))


@dataclass(frozen=True)
class _Tile:
    """One block of queries paired with one shard of candidates sorted by id."""

    requests: pa.Table
    queries: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray

    def score_lists(self, lists: int) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """Yield each query's request, partial scores (list x candidate) and eligibility mask."""
        norms = (
            np.linalg.norm(matrix, axis=1).max()
            for matrix in (self.queries, self.vectors)
        )
        # Doubles multiply much faster than integers and are exact while sums stay below this bound.
        dtype = np.float64 if math.prod(norms) < 2**52 else np.int64
        query_slices = np.array_split(self.queries.astype(dtype), lists, axis=1)
        candidate_slices = np.array_split(self.vectors.astype(dtype).T, lists)
        requests = self.requests.to_pylist()
        batch_size = max(1, _SCORES_PER_BATCH // len(self.ids))
        for start in range(0, len(requests), batch_size):
            batch = slice(start, start + batch_size)
            scores = np.stack(
                [q[batch] @ c for q, c in zip(query_slices, candidate_slices)], 1
            )
            for request, partial_scores in zip(
                requests[batch], scores.astype(np.int64)
            ):
                yield request, partial_scores, self.ids != request["query_id"]


# A shard's result for one query: candidate ids, scores or upper bounds, and an is-exact mask.
_Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def _scan_list_heads(k: int, lists: int, tile: _Tile) -> Iterator[_Entries]:
    for _, scores, is_eligible in tile.score_lists(lists):
        depth = min(k + 1, len(tile.ids))
        min_head_score = np.partition(scores, -depth, axis=1)[:, [-depth]]
        is_head = (scores >= min_head_score).any(axis=0) & is_eligible
        yield _select_top_entries(k, tile.ids[is_head], scores[:, is_head].sum(axis=0))


def _scan_above_threshold(lists: int, tile: _Tile) -> Iterator[_Entries]:
    for request, scores, is_eligible in tile.score_lists(lists):
        cutoff = request["cutoff"] or {"score": _NO_SCORE, "vec_id": 0}
        # A candidate that would lose the tie-break must exceed the cutoff by at least 1.
        required_score = cutoff["score"] + (tile.ids > cutoff["vec_id"])
        threshold = -(-required_score // lists)
        meets_threshold = scores >= threshold
        indices = np.flatnonzero(meets_threshold.any(axis=0) & is_eligible)
        upper_bounds = np.maximum(scores[:, indices], threshold[indices] - 1).sum(
            axis=0
        )
        yield tile.ids[indices], upper_bounds, meets_threshold[:, indices].all(axis=0)


def _compute_exact_scores(k: int, tile: _Tile) -> Iterator[_Entries]:
    for query, requested_ids in zip(tile.queries, tile.requests["vec_ids"]):
        ids = requested_ids.values.to_numpy()
        yield _select_top_entries(
            k, ids, tile.vectors[np.searchsorted(tile.ids, ids)] @ query
        )


def _select_top_entries(k: int, ids: np.ndarray, scores: np.ndarray) -> _Entries:
    top_indices = np.lexsort((ids, -scores))[:k]
    return ids[top_indices], scores[top_indices], np.ones(len(top_indices), bool)


@dataclass(frozen=True)
class _Grid:
    """A partitioning of the search into query blocks x candidate shards."""

    candidates: DataFrame
    dimensions: int
    blocks: int
    shards: int

    @classmethod
    def over(
        cls, queries: DataFrame, candidates: DataFrame, shard_vectors: int
    ) -> "_Grid":
        """Build a grid for two materialized DataFrames, with at least one tile per core."""
        aggregates = F.count("*"), F.max(F.size("vector"))
        counts, lengths = zip(
            *(df.agg(*aggregates).first() for df in (queries, candidates))
        )
        dimensions = max(length or 1 for length in lengths)
        shard_size = min(shard_vectors, _SHARD_COMPONENTS / dimensions)
        sizes = shard_size / _BLOCKS_PER_SHARD, shard_size
        blocks, shards = (
            max(1, math.ceil(count / size)) for count, size in zip(counts, sizes)
        )
        cores = queries.sparkSession.sparkContext.defaultParallelism
        return cls(
            candidates, dimensions, blocks, max(shards, math.ceil(cores / blocks))
        )

    def to_every_shard(self, requests: DataFrame) -> DataFrame:
        """Replicate each query's request to every shard."""
        return requests.withColumn("shard", _explode_range(self.shards))

    def run(
        self, phase: Callable[[_Tile], Iterator[_Entries]], requests: DataFrame
    ) -> DataFrame:
        """Run `phase` on each tile and return the `entries` per `query_id` and `shard`."""
        dimensions = self.dimensions

        def to_matrix(table: pa.Table) -> np.ndarray:
            return (
                table["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, dimensions)
            )

        def process_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            results = [
                (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))
            ]
            if len(block) and len(shard):
                shard = shard.sort_by("vec_id")
                tile_requests = block.drop_columns("vector")
                ids = shard["vec_id"].to_numpy()
                results += phase(
                    _Tile(tile_requests, to_matrix(block), ids, to_matrix(shard))
                )
            fields = [np.concatenate(field) for field in zip(*results)]
            entries = pa.ListArray.from_arrays(
                np.cumsum([len(ids) for ids, _, _ in results]),
                pa.StructArray.from_arrays(fields, ["vec_id", "score", "is_exact"]),
            )
            result_keys = block.select(["query_id", "shard"]).slice(0, len(entries))
            return result_keys.append_column("entries", entries)

        padding = array_repeat(lit(0).cast("bigint"), dimensions - F.size("vector"))
        num_partitions = get_shuffle_partitions(requests.sparkSession)
        blocks = requests.withColumn("block", _hash_bucket(self.blocks, "query_id"))
        shards = self.candidates.withColumn(
            "shard", _hash_bucket(self.shards, "vec_id")
        )
        blocks, shards = (
            df.withColumn("vector", concat("vector", padding))
            .repartition(num_partitions, "block", "shard")
            .groupBy("block", "shard")
            for df in (blocks, shards.withColumn("block", _explode_range(self.blocks)))
        )
        entry_type = "struct<vec_id: bigint, score: bigint, is_exact: boolean>"
        schema = f"query_id bigint, shard int, entries array<{entry_type}>"
        return blocks.cogroup(shards).applyInArrow(process_tile, schema)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _hash_bucket(num_buckets: int, key: str) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def _clean_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed = df.select(col(vec_id).cast("bigint"), col(vector).cast("array<bigint>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        typed.toDF("vec_id", "vector")
        .filter(col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _limit_duplicate_vectors(candidates: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most `max_copies` rows per distinct vector, preferring the smallest ids.

    Identical vectors always tie, so only the smallest ids can appear in a result. Each task prunes
    its own duplicates before the shuffle.
    """
    row_num = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        candidates.withColumn("copy", row_num)
        .filter(col("copy") <= max_copies)
        .drop("copy")
    )


def _explode_scores(results: DataFrame, entries: Column) -> DataFrame:
    return results.select("query_id", inline(entries)).drop("is_exact")


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the top k exact scores per query, deduplicating repeated candidates."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _get_cutoffs(top_scores: DataFrame, k: int) -> DataFrame:
    kth_scores = top_scores.filter(col("rank") == k)
    return kth_scores.select("query_id", struct("score", "vec_id").alias("cutoff"))


def _needs_exact_score(entry: Column) -> Column:
    """Check whether an entry's score is inexact and its upper bound meets the cutoff, if any."""
    loses_tie = (entry["vec_id"] > col("cutoff.vec_id")).cast("int")
    is_below_cutoff = entry["score"] < col("cutoff.score") + loses_tie
    return ~entry["is_exact"] & ~is_below_cutoff.eqNullSafe(True)
