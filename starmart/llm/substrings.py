"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic. Shards are therefore partitioned by content
(see `passages`): all copies of a window go to the same shard, and each passage is queried against
the only index that could contain it. Hashes are used only for partitioning; the index compares words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    from_lists,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    reduce_rows,
    starts_run,
    to_binary,
)
from starmart.llm.documents import deduplicate_texts_by_id
from starmart.llm.fm_index import FMIndex
from starmart.llm.passages import find_shared_passages
from starmart.llm.tasks import (
    make_batch_udf,
    blocks,
    map_groups,
    stored,
    materialize_result,
)
from starmart.llm.words import Words
from starmart.operators.lookup import lookup

WINDOW = 13
SHARD_WORDS = 300_000

# Bytes of text per shard word at which an anchor bucket uses about as much memory as a shard.
_BUCKET_BYTES_PER_WORD = 64
# An anchor is a hot key if its passages would fill this fraction of a shard.
_HOT_ANCHOR_SHARE = 0.02


def remove_repeated_spans(
    documents: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every span of `window` words that also occurs in a document with a smaller id.

    Returns one row per document: `doc_id`, the remaining `text`, the original `n_words` and `n_removed`.
    Spans are matched against the original input. Words are split on ASCII whitespace and compared
    exactly. A word is removed with its trailing whitespace; all other text is preserved.

    Repeats within one document are kept. Null text becomes empty, and text shorter than the window is
    never changed. Null and duplicate ids are handled by `deduplicate_texts_by_id`; other columns are ignored.
    """
    texts = deduplicate_texts_by_id(documents)
    # The collected lists are bounded, since a document has fewer spans than words.
    span_aggs = F.collect_list("start").alias("starts"), F.collect_list("stop").alias(
        "stops"
    )
    spans = materialize_result(
        texts.sparkSession,
        lambda: _find_spans(texts, window, shard_words)
        .groupBy("doc_id")
        .agg(*span_aggs),
    )
    trim_udf = make_batch_udf(
        _trim_documents, "text string, n_words long, n_removed long"
    )
    trimmed = trim_udf(F.struct("text", "starts", "stops")).alias("trimmed")
    return (
        texts.join(spans, "doc_id", "left")
        .select("doc_id", trimmed)
        .select("doc_id", "trimmed.*")
    )


def find_repeated_spans(
    documents: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return the word spans (`doc_id`, `start`, `stop`) that `remove_repeated_spans` removes. They may overlap."""
    return _find_spans(deduplicate_texts_by_id(documents), window, shard_words)


def _find_spans(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    passages_per_shard = max(shard_words // window, 1)
    passages = stored(
        find_shared_passages(texts, window, shard_words * _BUCKET_BYTES_PER_WORD)
    )
    distinct = stored(_deduplicate_passages(passages))
    hot_anchors = stored(
        distinct.groupBy("anchor")
        .count()
        .where(F.col("count") > passages_per_shard * _HOT_ANCHOR_SHARE + 1)
    )
    if not hot_anchors.isEmpty():
        windows = stored(
            _explode_windows(lookup(passages, hot_anchors, "anchor", "semi"), window)
        )
        passages = lookup(passages, hot_anchors, "anchor", "anti").unionByName(windows)
        distinct = lookup(distinct, hot_anchors, "anchor", "anti").unionByName(
            stored(_deduplicate_passages(windows))
        )

    sharded = distinct.withColumn(
        "shard", F.pmod("anchor", F.lit(distinct.count() // passages_per_shard + 1))
    )
    schema = (
        "anchor long, digest long, first_id long, is_first boolean, begin int, end int"
    )
    matches = stored(
        map_groups(sharded, ["shard"], partial(_match_shard, window=window), schema)
    )
    join_condition = (F.col("doc_id") == F.col("first_id")) == F.col("is_first")
    matched = lookup(
        passages.drop("passage"), matches, ["anchor", "digest"], where=join_condition
    )
    return matched.selectExpr("doc_id", "start + begin AS start", "start + end AS stop")


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    doc_id_bounds = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    return passages.groupBy("anchor", "digest", "passage").agg(*doc_id_bounds)


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    """Make each window its own passage and anchor, spreading a frequent phrase across shards to avoid skew."""
    tokenized = passages.select(
        "doc_id", "start", F.split("passage", " ").alias("words")
    )
    shift = F.explode(F.sequence(F.lit(0), F.size("words") - window)).alias("shift")
    windows = tokenized.select("*", shift).selectExpr(
        "doc_id",
        "start + shift AS start",
        f"array_join(slice(words, shift + 1, {window}), ' ') AS passage",
    )
    return windows.withColumns(
        {
            "anchor": F.xxhash64(F.lit(window), "passage"),
            "digest": F.xxhash64("passage"),
        }
    )


def _match_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index the distinct passages in `first_id` order and match each against those of earlier documents.

    A passage is queried once for its first document, and once more for all later documents combined.
    """
    shard = shard.sort_by("first_id")
    words = pc.split_pattern(shard["passage"].combine_chunks(), " ")
    symbols = words.values.dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_numpy()
    index = FMIndex(symbols, offsets)

    first_ids = shard["first_id"].to_numpy()
    last_ids = shard["last_id"].to_numpy()
    duplicated = np.flatnonzero(last_ids > first_ids)
    rows = np.append(np.arange(len(shard)), duplicated)
    query_doc_ids = np.append(first_ids, last_ids[duplicated])
    sizes = np.diff(offsets)[rows]
    query_symbols = symbols[concat_ranges(offsets[rows], sizes)]
    lengths = index.matching_statistics(
        query_symbols,
        sizes_to_offsets(sizes),
        np.searchsorted(first_ids, query_doc_ids),
        window,
    )

    match_positions = np.flatnonzero(lengths >= window)
    query_indices = sizes_to_row_indices(sizes)[match_positions]
    begins = (match_positions - sizes_to_offsets(sizes)[query_indices]).astype(np.int32)
    ends = begins + lengths[match_positions]
    is_maximal = starts_run(query_indices, ends)
    query_indices = query_indices[is_maximal]
    keys = {
        name: shard[name].take(rows[query_indices])
        for name in ("anchor", "digest", "first_id")
    }
    return pa.table(
        keys
        | {
            "is_first": query_indices < len(shard),
            "begin": begins[is_maximal],
            "end": ends[is_maximal],
        }
    )


def _trim_documents(documents: pa.StructArray) -> pa.StructArray:
    return pa.concat_arrays(
        [
            _trim_block(*documents[block].flatten())
            for block in blocks(documents.field("text"))
        ]
    )


def _trim_block(
    texts: pa.Array, starts: pa.ListArray, stops: pa.ListArray
) -> pa.StructArray:
    words = Words.of(texts)

    def count_boundaries(boundaries: pa.ListArray) -> np.ndarray:
        positions, offsets = from_lists(boundaries)
        return np.bincount(
            positions + np.repeat(words.offsets[:-1], np.diff(offsets)),
            minlength=len(words.starts) + 1,
        )

    is_removed = np.cumsum(count_boundaries(starts) - count_boundaries(stops))[:-1] > 0
    whitespace_ends = np.minimum(
        np.append(words.starts, len(words.data))[1:],
        words.byte_offsets[words.owners + 1],
    )
    removed_bytes = (whitespace_ends - words.starts) * is_removed
    data = np.delete(
        words.data, concat_ranges(words.starts[is_removed], removed_bytes[is_removed])
    )
    offsets = words.byte_offsets - sizes_to_offsets(
        reduce_rows(np.add, removed_bytes, words.offsets)
    )
    columns = (
        to_binary(data, offsets).view(pa.string()),
        words.counts,
        reduce_rows(np.add, is_removed, words.offsets),
    )
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
