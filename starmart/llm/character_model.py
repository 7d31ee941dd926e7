"""A character-level 4-gram language model of word spelling, fitted on the full corpus."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.arrays import from_binary
from starmart.llm.tasks import blocks, map_batches

NGRAM_ORDER = 4
NUM_SYMBOLS = 32
NUM_STATES = NUM_SYMBOLS ** (NGRAM_ORDER - 1)
BOUNDARY_SYMBOL = 0


def _byte_to_symbol(byte: int) -> int:
    """Map a-z to 1-26, digits to 27, non-ASCII bytes to 28-31, and everything else to the word boundary symbol."""
    if byte >= 0x80:
        return 28 if byte >= 0xC0 else 29 + byte % 3
    return 27 if chr(byte).isdigit() else string.ascii_lowercase.find(chr(byte)) + 1


BYTE_TO_SYMBOL = bytes(map(_byte_to_symbol, range(256)))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Return negative log-probabilities in nats, as a flat table indexed by `state * NUM_SYMBOLS + symbol`.

    A state is the last three symbols of the current word. Every character of every `text` is counted.
    """
    partial_counts = map_batches(
        documents.select("text"), _count_partition_ngrams, "gram long, count long"
    )
    # Safe to collect: at most one row per possible 4-gram.
    ngrams, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("gram").sum("count").toArrow().columns
    )
    return compute_smoothed_costs(np.bincount(ngrams, totals, NUM_SYMBOLS**NGRAM_ORDER))


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the occurrences of each symbol 4-gram in the lowercased texts."""
    data = from_binary(
        pc.utf8_lower(pc.binary_join_element_wise(texts.fill_null(""), "", " "))
    )[0]
    symbols = np.pad(translate(data, BYTE_TO_SYMBOL), (NGRAM_ORDER - 1, 0))
    bigrams = symbols[:-1].astype(np.uint16) * NUM_SYMBOLS + symbols[1:]
    return np.bincount(
        bigrams[:-2].astype(np.int64) * NUM_SYMBOLS**2 + bigrams[2:],
        minlength=NUM_SYMBOLS**NGRAM_ORDER,
    )


def compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute negative log-probabilities with interpolated Witten-Bell smoothing. Context resets at word boundaries."""
    counts = counts.reshape((NUM_SYMBOLS,) * NGRAM_ORDER)
    probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        ngram_counts = counts.sum(axis=tuple(range(NGRAM_ORDER - order)))
        for inner_axis in range(1, order - 1):
            np.moveaxis(ngram_counts, inner_axis, 0)[BOUNDARY_SYMBOL] = 0
        num_successors = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (ngram_counts + num_successors * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_successors
        )
    costs = -np.log(probs).ravel().astype(np.float32)
    # Treat consecutive separators as a single word boundary.
    costs[BOUNDARY_SYMBOL] = 0
    return costs


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in batches:
        for block in blocks(batch["text"]):
            counts += count_ngrams(batch["text"][block])
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})
