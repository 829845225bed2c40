"""Random split trees, MinHash sampling and per-bucket set operations for a chosen-path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from arrbook.llm.tasks import sizes_to_offsets, concat_ranges
from arrbook.llm.words import TokenizedTexts

SKETCH_TOKENS = 128
_SKETCH_BITS = 4
_MAX_CELLS_PER_MATMUL = 1 << 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Split:
    """A node in the split tree. Sets that sample the same token share a bucket, which is passed to each child."""

    children: tuple["Split", ...] = ()

    def walk(self) -> Iterator["Split"]:
        """Yield this split and its descendants in pre-order, so each subtree is contiguous."""
        yield self
        for child in self.children:
            yield from child.walk()

    @cached_property
    def descendants(self) -> int:
        """The number of descendants of this split."""
        return sum(1 + child.descendants for child in self.children)

    def survival(self, similarity: float) -> float:
        """Return the probability that two sets sharing a bucket here still share one in at least one leaf."""
        if not self.children:
            return 1.0
        return 1 - math.prod(
            1 - similarity * child.survival(similarity) for child in self.children
        )


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for a chosen-path similarity join.

    Attributes:
        threshold: the minimum Jaccard similarity of a matching pair.
        shingle_words: the number of words per shingle.
        recall: the minimum probability of finding a matching pair. The worst case is a pair exactly at the threshold
            whose buckets are oversized at every level; recall is much higher for other pairs.
        small_bucket: a bucket with at most this many sets is compared by brute force instead of being split.
        depth: after this many splits, a bucket is compared by brute force in tiles, regardless of its size.
        tile_sets, tile_shingles: the approximate maximum number of sets and shingles on one side of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    small_bucket: int = 128
    depth: int = 5
    tile_sets: int = 2048
    tile_shingles: int = 1 << 20
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.depth > 0
        ):
            raise ValueError(f"Settings out of range: {self}")

    @cached_property
    def root(self) -> Split:
        """The root of the split tree. Independent repetitions are added until the target recall is reached."""
        rng = np.random.default_rng(self.seed)

        def build_subtrees(levels: int) -> tuple[Split, ...]:
            n_children = int(1 / self.threshold + rng.random()) if levels else 0
            return tuple(Split(build_subtrees(levels - 1)) for _ in range(n_children))

        tree = Split(build_subtrees(self.depth))
        while tree.survival(self.threshold) - self._sketch_loss < self.recall:
            tree = Split(tree.children + build_subtrees(self.depth))
        return tree

    @cached_property
    def sketch_distance(self) -> int:
        """The Hamming distance cutoff for sketches, which uses at most 1% of the allowed false negative rate."""
        per_token_pmf = (1 - self.threshold) * np.polynomial.polynomial.polypow(
            [0.5, 0.5], _SKETCH_BITS
        )
        per_token_pmf[0] += self.threshold
        distance_pmf = np.polynomial.polynomial.polypow(per_token_pmf, SKETCH_TOKENS)
        return int(np.searchsorted(np.cumsum(distance_pmf), 1 - self._sketch_loss))

    @property
    def _sketch_loss(self) -> float:
        return (1 - self.recall) / 100

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, including duplicates, and the shingle count per text.

        A text shorter than the shingle size has one shingle, and a text with no words has none.
        """
        words = TokenizedTexts(texts)
        width = self.shingle_words
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        padded = np.zeros(len(words.ids) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.ids)) + width * words.text_of] = word_hashes[
            words.ids
        ]
        shingle_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            shingle_hashes = (
                shingle_hashes ^ padded[offset : offset - width]
            ) * _HASH_MULTIPLIER
            shingle_hashes ^= shingle_hashes >> 32
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        return (
            shingle_hashes[
                concat_ranges(words.first[:-1] + width * np.arange(len(texts)), counts)
            ],
            counts,
        )

    def sample(self, texts: pa.Array) -> list:
        """Return each text's shingle count, MinHash value for each split, and sketch.

        Each split randomly permutes the tokens and takes each set's minimum, so two sets collide with probability
        equal to their Jaccard similarity. The sketch keeps four bits from each of 128 MinHash values.
        """
        shingles, counts = self.shingles(texts)
        n_splits = self.root.descendants
        non_empty = counts > 0
        tokens = shingles.astype(np.uint32)
        starts = sizes_to_offsets(counts)[:-1][non_empty]
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=max(n_splits, SKETCH_TOKENS)
            )
            | 1
        )
        minhashes = np.zeros((len(texts), len(multipliers)), np.uint32)
        for i, multiplier in enumerate(multipliers.astype(np.uint32)):
            minhashes[non_empty, i] = np.minimum.reduceat(tokens * multiplier, starts)
        nibbles = (
            minhashes[:, :SKETCH_TOKENS] * _HASH_MULTIPLIER >> (64 - _SKETCH_BITS)
        ).astype(np.uint8)
        sketches = nibbles[:, 0::2] << _SKETCH_BITS | nibbles[:, 1::2]
        return [
            counts,
            _matrix_to_list_array(minhashes[:, :n_splits].view(np.int32)),
            _matrix_to_list_array(sketches.view(np.int64)),
        ]


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the rows of two unsigned integer matrices."""
    batch_size = max(1, _MAX_CELLS_PER_MATMUL // 16 // right.size)
    xor_batches = (
        left[start : start + batch_size, :, None] ^ right.T
        for start in range(0, len(left), batch_size)
    )
    return np.concatenate(
        [np.bitwise_count(batch).sum(axis=1, dtype=np.uint16) for batch in xor_batches]
    )


def compute_set_overlaps(
    values: np.ndarray, counts: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size of each ``left`` set with each ``right`` set, and every set's distinct count.

    The sets are concatenated in ``values``. Values that occur on both sides become the columns of two
    incidence matrices, which are multiplied in column batches of bounded size.
    """
    order = np.argsort(values, kind="stable")
    values = values[order]
    set_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[order]
    is_new_value = np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    is_distinct = is_new_value | (np.diff(set_ids, prepend=-1) != 0)
    set_ids = set_ids[is_distinct]
    columns = np.cumsum(is_new_value[is_distinct], dtype=np.int32) - 1
    sizes = np.bincount(set_ids, minlength=len(counts))

    is_shared = np.bincount(columns) > 1
    for side in (left, right):
        is_shared &= (
            np.bincount(
                columns[(set_ids >= side.start) & (set_ids < side.stop)],
                minlength=len(is_shared),
            )
            > 0
        )
    mask = is_shared[columns]
    set_ids = set_ids[mask]
    columns = (np.cumsum(is_shared) - 1)[columns[mask]]

    overlaps = np.zeros((left.stop - left.start, right.stop - right.start), np.int32)
    n_columns = int(is_shared.sum())
    batch_size = max(1, _MAX_CELLS_PER_MATMUL // len(counts))
    for first_column in range(0, n_columns, batch_size):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + batch_size]
        )
        incidence = np.zeros(
            (len(counts), min(batch_size, n_columns - first_column)), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - first_column] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int32)
    return overlaps, sizes


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
