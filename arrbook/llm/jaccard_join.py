"""Link documents with similar word shingle sets, using a Chosen Path similarity join.

1. Identical texts are deduplicated to one set, which samples a token for every split of every repetition.
2. At each level, sets that sampled the same token share a bucket. Singleton buckets are dropped, small buckets
   become leaves, and large ones are split again unless their mean similarity is high.
3. Leaf buckets are compared by brute force, large ones in tiles: first by sketch, and then exactly for the few
   texts that still have a candidate. A pair is compared only in the first bucket that it shares.
4. Each tile emits per-text link counts and a spanning forest instead of the pairs themselves, so a large
   cluster of near duplicates does not produce a quadratic number of rows.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name
from arrbook.llm.chosen_path import (
    ChosenPathConfig,
    Split,
    hamming_distances,
    compute_set_overlaps,
)
from arrbook.llm.columns import typed_literal, pack_columns, text_or_empty
from arrbook.llm.components import connected_components
from arrbook.llm.hot_keys import salted_join, with_group_totals
from arrbook.llm.sieve import split_by_bloom_filter
from arrbook.llm.steps import materialize_narrow
from arrbook.llm.tasks import (
    SLICE_BYTES,
    chunk_by_size,
    map_batches,
    map_texts,
    sizes_to_offsets,
)
from arrbook.sources.scratch import materialize

# Splitting cannot shrink a bucket whose mean similarity reaches this fraction of the Jaccard threshold.
_HIGH_SIMILARITY_THRESHOLD = 0.9

_TEXT_KEY_COLUMNS = ["doc_id", "digest"]
_TILE_KEY_COLUMNS = ["bucket", "left_block", "right_block"]


def find_similarity_classes(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id``, ``class_id`` and ``n_links`` for each.

    Two documents are linked if their texts are identical, or if the Jaccard similarity of their shingle sets
    is at least the threshold. Word comparison ignores ASCII case and punctuation, and a text shorter than a
    shingle counts as one shingle. ``n_links`` counts the other documents linked to this one, and ``class_id`` is
    the minimum ``doc_id`` in its connected component.

    Null text is treated as empty, and a text without words is linked only to its exact duplicates. Rows with a
    null ``doc_id`` are dropped. Rows that share a ``doc_id`` count as one document, using the text with the
    smallest MD5 digest.
    """
    schema = "size long, tokens array<int>, sketch array<long>"
    sampled = map_texts(
        _prepare_documents(docs), paths.sample, schema, _TEXT_KEY_COLUMNS
    ).select("row.*", "size", "tokens", "sketch")
    sampled = materialize(sampled)
    materialize_fn = partial(materialize_narrow, about_rows=sampled.count())
    doc_digests = sampled.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    canonical_docs = materialize_fn(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    shingle_sets = sampled.join(canonical_docs, _TEXT_KEY_COLUMNS).dropDuplicates(
        _TEXT_KEY_COLUMNS
    )

    candidates = materialize_fn(
        _find_candidates(
            shingle_sets,
            _assign_leaf_buckets(shingle_sets, paths, materialize_fn),
            paths,
        )
    )
    links = materialize_fn(
        _verify_candidates(candidates, canonical_docs, _prepare_documents(docs), paths)
    )
    components = connected_components(links.select("doc_id", "leader")).toDF(
        "doc_id", "root"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (
        canonical_docs.join(components, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .select(
            "digest",
            F.coalesce("root", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return salted_join(doc_digests, classes, "digest", "doc_id").select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each class of :func:`find_similarity_classes`, with all its columns."""
    duplicates = (
        find_similarity_classes(docs, paths)
        .filter(F.col("doc_id") != F.col("class_id"))
        .select("doc_id", "class_id")
    )
    repeated_ids = (
        _prepare_documents(docs)
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
    )
    affected_ids = materialize_narrow(
        union_by_name([duplicates, repeated_ids]), docs.count()
    )
    maybe_affected, unaffected = split_by_bloom_filter(
        _prepare_documents(docs, pack_columns(*docs.columns)), affected_ids, ["doc_id"]
    )
    retained = maybe_affected.join(
        affected_ids.filter(F.col("class_id").isNotNull()), "doc_id", "left_anti"
    )
    deduplicated = retained.groupBy("doc_id").agg(
        F.min_by("row", "digest").alias("row")
    )
    return unaffected.select("row").union(deduplicated.select("row")).select("row.*")


def _prepare_documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    text = text_or_empty()
    doc_id = F.col("doc_id").cast("long")
    digest = F.unhex(F.md5(text)).alias("digest")
    return docs.filter(doc_id.isNotNull()).select(
        doc_id, digest, text.alias("text"), *extra_columns
    )


def _assign_leaf_buckets(
    shingle_sets: DataFrame,
    paths: ChosenPathConfig,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``doc_id`` and ``bucket`` for each member of a leaf bucket, with the bucket's number of ``blocks``."""
    null_int = F.lit(None).cast("int")
    initial_columns = {
        "bucket": F.lit(0).cast("long"),
        "split": F.lit(0),
        "glimpse": F.col("sketch")[0],
        "blocks": null_int,
    }
    pending = _split_buckets(
        shingle_sets.filter(F.col("size") > 0).withColumns(initial_columns), paths.root
    )
    leaves = []
    num_blocks = F.ceil(
        F.greatest(
            F.col("sets") / paths.tile_sets, F.col("shingles") / paths.tile_shingles
        )
    ).cast("int")
    for level in range(1, paths.depth + 1):
        # Nearly all first-level buckets are singletons, so the similarity aggregates are not worth computing there.
        aggregates, mean_similarity = (
            _bucket_similarity_exprs() if level > 1 else ({}, F.lit(0))
        )
        aggregates.update(sets=(F.sum, F.lit(1)), shingles=(F.sum, "size"))
        non_singletons = with_group_totals(
            pending, "bucket", "doc_id", **aggregates
        ).filter(F.col("sets") > 1)
        is_leaf = (F.col("sets") <= paths.small_bucket) | (
            mean_similarity >= _HIGH_SIMILARITY_THRESHOLD * paths.threshold
        )
        with_blocks = non_singletons.withColumn(
            "blocks", F.when(is_leaf | (level == paths.depth), num_blocks)
        )
        materialized = materialize_fn(_split_buckets(with_blocks, paths.root))
        leaves.append(materialized.select("doc_id", "bucket", "blocks").dropna())
        pending = materialized.filter(F.isnull("blocks"))
        if pending.isEmpty():
            break
    return union_by_name(leaves)


def _bucket_similarity_exprs() -> tuple[dict, Column]:
    """Return per-bucket aggregates and an expression that estimates the bucket's mean similarity from them.

    ``glimpse`` holds bits of 16 sampled tokens. The more skewed a bit is in a bucket, the more pairs share that token.
    """
    bit_sums = {
        f"ones{bit}": (F.sum, F.shiftright("glimpse", bit).bitwiseAND(1))
        for bit in range(0, 64, 4)
    }
    return bit_sums, sum(
        (2 * F.col(name) / F.col("sets") - 1) ** 2 for name in bit_sums
    ) / len(bit_sums)


def _split_buckets(df: DataFrame, root: Split) -> DataFrame:
    """Explode each row with null ``blocks`` into its child splits, keeping the tokens their descendants need."""
    steps_by_split = []
    for split in root.walk():
        child_offsets = (
            sizes_to_offsets([1 + child.descendants for child in split.children]) + 1
        )
        steps_by_split.append(
            [
                [int(offset), child.descendants]
                for offset, child in zip(child_offsets, split.children)
            ]
        )
    next_steps = F.when(
        F.isnull("blocks"),
        typed_literal(steps_by_split, "array<array<array<int>>>")[F.col("split")],
    )
    offset = F.col("step")[0]
    num_descendants = F.col("step")[1]
    child_bucket = F.xxhash64(
        "bucket", F.col("split") + offset, F.element_at("tokens", offset)
    )
    return df.withColumn("step", F.explode_outer(next_steps)).select(
        *("doc_id", "size", "glimpse", "blocks"),
        F.when(F.isnull("blocks"), child_bucket)
        .otherwise(F.col("bucket"))
        .alias("bucket"),
        (F.col("split") + offset).alias("split"),
        F.slice("tokens", offset + 1, num_descendants).alias("tokens"),
    )


def _find_candidates(
    shingle_sets: DataFrame, buckets: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Return the texts in each tile that have a candidate match. Left texts carry a bitmask over the right texts."""
    doc_buckets = buckets.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "blocks"))).alias("own")
    )
    memberships = doc_buckets.join(shingle_sets, "doc_id").select(
        "doc_id", "sketch", "own", F.posexplode("own").alias("number", "at")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("at.blocks")).cast("int")
    tiled = memberships.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1))
    ).select(
        "at.bucket",
        F.least(block, "other").alias("left_block"),
        F.greatest(block, "other").alias("right_block"),
        (block > F.col("other")).alias("on_right"),
        "doc_id",
        "sketch",
        F.slice("own.bucket", 1, F.col("number")).alias("earlier"),
    )
    schema = "bucket long, left_block int, right_block int, on_right boolean, doc_id long, partners binary"
    return _map_tiles(tiled, partial(_screen_tiles, paths), schema)


def _verify_candidates(
    candidates: DataFrame,
    canonical_docs: DataFrame,
    documents: DataFrame,
    paths: ChosenPathConfig,
) -> DataFrame:
    """Return ``doc_id``, the ``links`` count and the minimum connected id for each linked text in each tile."""
    keyed_candidates = candidates.join(canonical_docs, "doc_id")
    prefiltered_docs, _ = split_by_bloom_filter(documents, candidates, ["doc_id"])
    texts = prefiltered_docs.join(
        keyed_candidates.select(_TEXT_KEY_COLUMNS), _TEXT_KEY_COLUMNS, "left_semi"
    ).dropDuplicates(_TEXT_KEY_COLUMNS)
    text = F.make_valid_utf8("text").alias("text")
    tiled = keyed_candidates.join(texts, _TEXT_KEY_COLUMNS).select(
        *_TILE_KEY_COLUMNS, "on_right", "doc_id", "partners", "copies", text
    )
    return _map_tiles(
        tiled, partial(_verify_tiles, paths), "doc_id long, links long, leader long"
    )


def _map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, each sorted by side (left first) and then by id."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            batch = pa.concat_batches([*buffered, batch])
            last_tile_start = _tile_bounds(batch)[-2]
            buffered = [batch[last_tile_start:]]
            if last_tile_start:
                yield from func(batch[:last_tile_start])
        for batch in buffered:
            yield from func(batch)

    # A tile's cost is not proportional to its size in bytes, so small partitions must not be coalesced.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartition(num_partitions, *_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "on_right", "doc_id"
    )
    return map_batches(sorted_df, process_partition, schema)


def _tile_bounds(batch: pa.RecordBatch) -> list[int]:
    key_changed = np.any(
        [np.diff(batch[key].to_numpy()) != 0 for key in _TILE_KEY_COLUMNS], axis=0
    )
    return [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice, slice]]:
    """Yield each tile's row slice and its left and right slices within it. A diagonal tile's sides are the same."""
    is_diagonal = batch["left_block"].to_numpy() == batch["right_block"].to_numpy()
    right_offsets = sizes_to_offsets(
        batch["on_right"].to_numpy(zero_copy_only=False)
    ).tolist()
    for start, stop in pairwise(_tile_bounds(batch)):
        size = stop - start
        right_size = right_offsets[stop] - right_offsets[start]
        if is_diagonal[start]:
            yield slice(start, stop), slice(0, size), slice(0, size)
        elif 0 < right_size < size:
            yield slice(start, stop), slice(0, size - right_size), slice(
                size - right_size, size
            )


def _screen_tiles(
    paths: ChosenPathConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sketches are within the Hamming distance limit and that share no earlier bucket."""
    sketches = (
        batch["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
    )
    earlier_buckets = batch["earlier"].flatten().to_numpy()
    counts = batch["earlier"].value_lengths().to_numpy()
    offsets = sizes_to_offsets(counts)
    candidate_indices = []
    partner_masks = []
    for tile, left, right in _iter_tiles(batch):
        is_candidate = (
            hamming_distances(sketches[tile][left], sketches[tile][right])
            <= paths.sketch_distance
        )
        if left == right:
            np.fill_diagonal(is_candidate, False)
        if not is_candidate.any():
            continue
        is_candidate &= (
            compute_set_overlaps(
                earlier_buckets[offsets[tile.start] : offsets[tile.stop]],
                counts[tile],
                left,
                right,
            )[0]
            == 0
        )
        left_indices = np.flatnonzero(is_candidate.any(axis=1))
        right_indices = np.flatnonzero(is_candidate.any(axis=0))
        candidate_indices.extend(tile.start + left_indices)
        partner_masks.extend(
            map(
                bytes, np.packbits(is_candidate[left_indices][:, right_indices], axis=1)
            )
        )
        if left != right:
            candidate_indices.extend(tile.start + right.start + right_indices)
            partner_masks.extend([b""] * len(right_indices))
    candidates = batch.select([*_TILE_KEY_COLUMNS, "on_right", "doc_id"]).take(
        np.array(candidate_indices, np.int64)
    )
    yield candidates.append_column("partners", pa.array(partner_masks, pa.binary()))


def _verify_tiles(
    paths: ChosenPathConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Compute the exact Jaccard similarity of the candidate pairs and aggregate the links per text."""
    chunks = chunk_by_size(pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES)
    chunk_shingles = [
        paths.shingles(batch["text"][start:stop]) for start, stop in chunks
    ]
    shingles, counts = map(np.concatenate, zip(*chunk_shingles))
    offsets = sizes_to_offsets(counts)
    partner_masks = batch["partners"].to_pylist()
    ids = batch["doc_id"].to_numpy()
    copy_counts = batch["copies"].to_numpy()
    link_counts = np.zeros(len(batch), np.int64)
    component_ids = ids.copy()
    for tile, left, right in _iter_tiles(batch):
        overlaps, sizes = compute_set_overlaps(
            shingles[offsets[tile.start] : offsets[tile.stop]],
            counts[tile],
            left,
            right,
        )
        packed_masks = np.frombuffer(b"".join(partner_masks[tile]), np.uint8).reshape(
            len(overlaps), -1
        )
        adjacency = np.unpackbits(packed_masks, axis=1, count=overlaps.shape[1]).view(
            bool
        )
        adjacency &= (
            overlaps
            / (np.add.outer(sizes[left], sizes[right], dtype=np.int32) - overlaps)
            >= paths.threshold
        )
        link_counts[tile][left] = np.einsum(
            "ij,j->i", adjacency, copy_counts[tile][right]
        )
        link_counts[tile][right] = np.einsum(
            "ij,i->j", adjacency, copy_counts[tile][left]
        )
        component_ids[tile] = _min_connected_ids(ids[tile], adjacency, left, right)
    yield pa.record_batch(
        [ids, link_counts, component_ids], names=["doc_id", "links", "leader"]
    ).filter(link_counts > 0)


def _min_connected_ids(
    ids: np.ndarray, adjacency: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the minimum id in each text's connected component within a tile, using breadth-first search."""
    component_ids = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for source in np.argsort(ids):
        frontier = (ids == ids[source]) & unvisited
        while frontier.any():
            component_ids[frontier], unvisited[frontier] = ids[source], False
            reached = np.zeros(len(ids), bool)
            reached[right] |= adjacency[frontier[left]].any(axis=0)
            reached[left] |= adjacency[:, frontier[right]].any(axis=1)
            frontier = reached & unvisited
    return component_ids
