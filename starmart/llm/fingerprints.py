"""MinHash document fingerprints: compact signatures for estimating Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import GOLDEN_GAMMA, from_binary, mix64, to_binary
from starmart.llm.linking import BLOCK_SHINGLES, link_documents
from starmart.llm.tasks import make_batch_udf, make_text_udf
from starmart.llm.tiles import LinkRule
from starmart.llm.words import HashSets, shingle_sets

# Small blocks keep the shingles in the CPU cache while all permutations are applied.
_BLOCK_BYTES = 2**18


@dataclass(frozen=True)
class MinHash:
    """MinHash sketcher that uses `width` strongly universal multiply-add-shift hash functions."""

    width: int
    dtype = np.dtype("<u4")

    def sketch(self, sets: HashSets) -> np.ndarray:
        """Compute one signature per set. The signature of an empty set has all bits set."""
        multipliers, addends = (
            mix64(GOLDEN_GAMMA * np.arange(1, 2 * self.width + 1, dtype=np.uint64))
            .reshape(-1, 2)
            .T
        )
        keys = sets.values >> 32
        non_empty = np.flatnonzero(sets.sizes)
        permuted = np.empty_like(keys)
        starts = sets.offsets[non_empty]
        min_hashes = np.empty((self.width, len(non_empty)), np.uint64)
        for multiplier, addend, row in zip(multipliers, addends, min_hashes):
            np.multiply(keys, multiplier, out=permuted)
            permuted += addend
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.full(
            (len(sets), self.width), np.iinfo(self.dtype).max, self.dtype
        )
        signatures[non_empty] = min_hashes.T >> 32
        return signatures

    def evidence_against(
        self,
        signature: np.ndarray,
        size: int,
        other_signatures: np.ndarray,
        other_sizes: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return the binomial log-likelihood ratio of the observed match rate versus `threshold`.

        The result is infinite where the set sizes alone make the threshold unreachable.
        """
        expected = min(threshold, 1 - 1e-12)
        observed = (signature == other_signatures).mean(axis=1).clip(1e-12, expected)
        divergence = observed * np.log(observed / expected) + (1 - observed) * np.log(
            (1 - observed) / (1 - expected)
        )
        passes_size_filter = np.minimum(size, other_sizes) + 1 > threshold * np.maximum(
            size, other_sizes
        )
        return np.where(passes_size_filter, self.width * divergence, np.inf)


def fingerprint(
    text: Column | str, permutations: int = 128, shingle_words: int = 5
) -> Column:
    """Compute the MinHash signature of the full text's word shingles, using four bytes per permutation.

    Texts that differ only in whitespace or ASCII case have equal fingerprints. Null, empty and blank
    texts share the same fingerprint. A text with fewer than `shingle_words` words is a single shingle.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return to_binary(
            MinHash(permutations).sketch(shingle_sets(texts, shingle_words))
        )

    return make_text_udf(compute_signatures, "binary", _BLOCK_BYTES)(text)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching hashes in two fingerprints, or null if either is null or their lengths differ."""
    return make_batch_udf(_batch_similarity, "double")(
        F.named_struct(F.lit("first"), first, F.lit("second"), second)
    )


def find_similar_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = 5,
    miss_rate: float = 1e-6,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster `documents` (`doc_id`, `text`) with MinHash LSH, verifying candidates by exact Jaccard similarity.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `kept` (true for the document with that id). Texts without words match
    nothing. Null and duplicate ids are handled by `deduplicate_texts_by_id`. Other columns are ignored.
    """
    rule = LinkRule.of(MinHash, threshold, shingle_words, band_rows, miss_rate)
    return link_documents(documents, rule, block_shingles)


def _batch_similarity(pairs: pa.StructArray) -> pa.Array:
    left_sizes, right_sizes = (
        np.diff(from_binary(side)[1]) for side in pairs.flatten()
    )
    is_comparable = (left_sizes == right_sizes) & (left_sizes > 0)
    (left, offsets), (right, _) = (
        from_binary(side) for side in pairs.filter(is_comparable).flatten()
    )
    matches = left.view(MinHash.dtype) == right.view(MinHash.dtype)
    offsets = offsets // MinHash.dtype.itemsize
    similarities = np.zeros(len(pairs))
    similarities[is_comparable] = np.add.reduceat(
        matches, offsets[:-1], dtype=np.int64
    ) / np.diff(offsets)
    return pa.array(similarities, mask=~is_comparable)
