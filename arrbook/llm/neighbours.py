"""Approximate nearest neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not cause task
skew. Each task indexes one shard and searches it for one block of queries; the top results from all shards are
then merged per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrbook.llm.tasks import ship_library
from arrbook.llm.vp_tree import LEAF_SIZE, TopKNeighbours, VantagePointTree
from arrbook.sources.scratch import materialize


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the trade-off between recall and cost, and for task size.

    Attributes:
        relaxation: the factor by which pruning is more aggressive than the triangle inequality allows; 1 is exact.
        min_recall, probes: each task measures its recall against brute force on ``probes`` of its queries, and
            lowers the relaxation until recall reaches ``min_recall``. A ``min_recall`` of zero leaves it unchanged.
        shard_rows, block_rows: the approximate number of vectors and queries per task.
    """

    relaxation: float = 4.0
    min_recall: float = 0.97
    probes: int = 32
    shard_rows: int = 16384
    block_rows: int = 2048
    leaf_size: int = LEAF_SIZE


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the inner product in double precision, and ties
    go to the smaller id. Candidates are all vectors with the query's dimension, excluding the one with its id.
    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite value.
    Rows that share an id are deduplicated to the lexicographically smallest vector.
    """
    if k < 1 or settings.relaxation < 1:
        raise ValueError("Both k and the relaxation must be at least 1")
    ship_library(vectors.sparkSession)
    vectors = materialize(_clean_vectors(vectors))
    queries = materialize(_clean_vectors(queries))
    num_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / settings.block_rows))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, settings)

    group_keys = ["length", "shard", "block"]
    grouped_vectors = _dealt(vectors, "shard", num_shards, "block", num_blocks).groupBy(
        group_keys
    )
    grouped_queries = _dealt(queries, "block", num_blocks, "shard", num_shards).groupBy(
        group_keys
    )
    candidates = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return (
        df.filter(is_valid).groupBy(vec_id).agg(F.min("embedding").alias("embedding"))
    )


def _dealt(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition the rows by id and replicate each one for every partition of the other side."""
    partition_id = (
        F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col)
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
        replica_col
    )
    return df.select(
        "vec_id",
        "embedding",
        F.size("embedding").alias("length"),
        partition_id,
        replica_id,
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: SearchSettings
) -> pa.Table:
    top_k = TopKNeighbours(np.empty(0, np.int64), np.empty((0, 0)), k)
    if len(shard) and len(block):
        tree, (query_ids, queries) = VantagePointTree(
            *_to_sorted_arrays(shard), settings.leaf_size
        ), _to_sorted_arrays(block)
        probe_slice = slice(None, None, math.ceil(len(queries) / settings.probes))
        relaxation = _tune_relaxation(
            tree, query_ids[probe_slice], queries[probe_slice], k, settings
        )
        top_k = tree.search(query_ids, queries, k, relaxation)
    has_result = top_k.scores > -np.inf
    query_ids = np.repeat(top_k.query_ids, has_result.sum(axis=1))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": top_k.ids[has_result],
            "score": top_k.scores[has_result],
        }
    )


def _tune_relaxation(
    tree: VantagePointTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    settings: SearchSettings,
) -> float:
    """Return the configured relaxation, lowered as needed until these queries reach ``min_recall``."""
    relaxation = settings.relaxation
    ground_truth = TopKNeighbours(query_ids, queries, k)
    ground_truth.offer(np.arange(len(queries)), tree.ids, tree.vectors)
    while relaxation > 1:
        results = tree.search(query_ids, queries, k, relaxation)
        if (
            np.mean(results.scores >= ground_truth.scores[:, -1:])
            >= settings.min_recall
        ):
            break
        relaxation = max(1.0, relaxation / 1.5)
    return relaxation


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, so that a retried task builds the same tree."""
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)
