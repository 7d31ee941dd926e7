"""Split documents into passages that can be sharded by content while keeping duplicate spans co-located.

The anchor of a word window is its minimizer: the smallest hash among the word n-grams inside it.
Identical windows have the same anchor, and adjacent windows usually do too. A passage is the text
covered by consecutive windows with the same anchor. An anchor that occurs in only one document
cannot be part of a cross-document duplicate, so its passages are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    from_binary,
    from_lists,
    mix64,
    sizes_to_row_indices,
    concat_ranges,
    run_offsets,
    to_binary,
)
from starmart.llm.tasks import blocks, map_batches, map_groups, map_text_blocks, stored
from starmart.llm.words import Words

_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u8"), ("doc_id", "<i8"), ("start", "<i4")])


def find_shared_passages(
    documents: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return passages whose anchor occurs in multiple documents, as `doc_id`, `start`, `anchor`, `passage`, `digest`.

    `start` is a word offset, and the words of a passage are joined by single spaces. Anchors are
    hash-partitioned for comparison, with one bucket per `bucket_bytes` of text.
    """
    buckets = (
        documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // bucket_bytes + 1
    partition_func = partial(_partition_occurrences, window=window, buckets=buckets)
    bucketed_occurrences = map_batches(
        documents, partition_func, "bucket long, is_settled boolean, occurrences binary"
    )
    shared_occurrences = map_groups(
        bucketed_occurrences,
        ["bucket"],
        _find_shared_in_bucket,
        "doc_id long, start int",
    )
    # Each document's collected list is bounded: at most two entries per word.
    starts = stored(
        shared_occurrences.groupBy("doc_id").agg(
            F.collect_list("start").alias("starts")
        )
    )
    extract_func = partial(_extract_passages, window=window)
    schema = "doc_id long, start int, anchor long, passage string"
    return map_text_blocks(
        documents.join(starts, "doc_id"), extract_func, schema
    ).withColumn("digest", F.xxhash64("passage"))


def _find_anchor_runs(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, window count and anchor of each passage in a block."""
    ngram_size = max(window // 2, 1)
    ngrams_per_window = window - ngram_size + 1
    anchors = words.gram_hashes(ngram_size)
    ngrams_covered = 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        ngrams_covered = ngrams_covered + step

    window_starts = np.flatnonzero(words.remaining >= window)
    anchors = anchors[window_starts]
    offsets = run_offsets(anchors, words.owners[window_starts])
    # A run exceeds `ngrams_per_window` windows only in periodic text, which is split into equal passages.
    passages_per_run = -(-np.diff(offsets) // ngrams_per_window)
    starts = np.repeat(
        offsets[:-1], passages_per_run
    ) + ngrams_per_window * concat_ranges(
        np.zeros_like(passages_per_run), passages_per_run
    )
    return (
        window_starts[starts],
        np.diff(starts, append=len(window_starts)),
        mix64(anchors[starts]),
    )


def _find_occurrences(block: pa.RecordBatch, window: int) -> np.ndarray:
    words = Words.of(block["text"])
    passage_starts, _, anchors = _find_anchor_runs(words, window)
    doc_indices = words.owners[passage_starts]
    occurrences = np.empty(len(passage_starts), _OCCURRENCE_DTYPE)
    occurrences["anchor"], occurrences["doc_id"] = (
        anchors,
        block["doc_id"].to_numpy()[doc_indices],
    )
    occurrences["start"] = passage_starts - words.offsets[doc_indices]
    return occurrences


def _group_by_anchor(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group occurrences by anchor.

    Returns the sorted occurrences, the start offset of each group, and a mask of the occurrences
    whose anchor also appears in another document.
    """
    occurrences = occurrences.take(np.argsort(occurrences["anchor"]))
    offsets = run_offsets(occurrences["anchor"])
    min_doc_ids, max_doc_ids = (
        ufunc.reduceat(occurrences["doc_id"], offsets[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    return (
        occurrences,
        offsets[:-1],
        np.repeat(min_doc_ids < max_doc_ids, np.diff(offsets)),
    )


def _partition_occurrences(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition occurrences into buckets by anchor.

    If an anchor is already shared across documents within a batch, only one occurrence is sent to its
    bucket. All of its occurrences are flagged `is_settled` and partitioned by document instead, so that
    heavily duplicated text does not skew any bucket.
    """
    for batch in filter(len, batches):
        occurrences = np.concatenate(
            [
                _find_occurrences(batch[row_slice], window)
                for row_slice in blocks(batch["text"])
            ]
        )
        occurrences, group_starts, is_shared = _group_by_anchor(occurrences)
        needs_comparison = ~is_shared
        needs_comparison[group_starts] = True
        for is_confirmed, key, subset in (
            (False, "anchor", occurrences[needs_comparison]),
            (True, "doc_id", occurrences[is_shared]),
        ):
            bucket_ids = (mix64(subset[key].astype(np.uint64)) % buckets).astype(
                np.min_scalar_type(buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            offsets = run_offsets(bucket_ids[order])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
                    "is_settled": np.full(len(offsets) - 1, is_confirmed),
                    "occurrences": to_binary(subset.take(order), offsets),
                }
            )


def _find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
    is_confirmed = bucket["is_settled"].to_numpy()
    confirmed, candidates = (
        from_binary(bucket["occurrences"].filter(mask))[0].view(_OCCURRENCE_DTYPE)
        for mask in (is_confirmed, ~is_confirmed)
    )
    candidates, _, is_shared = _group_by_anchor(candidates)
    shared = np.concatenate([confirmed, candidates[is_shared]])
    return pa.table({name: shared[name].copy() for name in ("doc_id", "start")})


def _extract_passages(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.of(block["text"])
    starts, offsets = from_lists(block["starts"])
    is_shared_start = np.zeros(len(words.starts), bool)
    is_shared_start[starts + words.offsets[sizes_to_row_indices(np.diff(offsets))]] = (
        True
    )

    runs = _find_anchor_runs(words, window)
    passage_starts, window_counts, anchors = (
        column[is_shared_start[runs[0]]] for column in runs
    )
    doc_indices = words.owners[passage_starts]
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": (passage_starts - words.offsets[doc_indices]).astype(np.int32),
            "anchor": anchors.view(np.int64),
            "passage": words.joined(passage_starts, window_counts + window - 1),
        }
    )
