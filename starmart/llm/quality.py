"""Text quality classification using an additive model over language-agnostic, document-level features."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from starmart.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from starmart.llm.arrays import from_lists, reduce_rows, to_lists
from starmart.llm.labels import MAX_EXAMPLES, sample_labelled_texts
from starmart.llm.tasks import make_text_udf
from starmart.llm.words import HashSets, Words, is_ascii_letter, sort_within_rows

_SENTENCE_TERMINATORS = b".!?"
_PROSE_PUNCTUATION = b".,;:?'\"-()"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "white_space": string.whitespace.encode(),
    "prose_mark": _PROSE_PUNCTUATION,
    "symbol": string.punctuation.encode().translate(None, _PROSE_PUNCTUATION),
}


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. The keys of `model.tables` are indices into `feature_names()`."""

    model: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality. Null is scored as an empty string."""
        model = self.model
        return make_text_udf(
            lambda texts: pa.array(model.probabilities(_feature_matrix(texts))),
            "double",
        )(text)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityClassifier:
    """Fit a classifier on the `text` of `documents` and on `labels` (`doc_id`, `label`; 1 is high quality).

    Features are extracted on the executors, and the model is fitted on the driver using at most
    `max_examples` examples. Null labels and other columns are ignored, and documents are deduplicated.
    With no training examples, every text scores 0.5.
    """
    features_udf = make_text_udf(_feature_lists, "array<double>")
    examples = sample_labelled_texts(documents, labels, max_examples)
    sample = (
        examples.select("doc_id", "label", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = from_lists(sample["features"])[0].reshape(
        len(sample), len(feature_names())
    )
    return QualityClassifier(
        fit_additive_model(features, sample["label"].to_numpy(), boosting)
    )


def feature_names() -> list[str]:
    """Return the feature names in the order the model uses them."""
    return list(text_statistics(pa.array([""])))


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute byte, word, repetition and line statistics for each text. Ratios with a zero denominator are zero."""
    words = Words.of(texts)
    return (
        _byte_statistics(words)
        | _word_statistics(words)
        | _repetition_statistics(words)
        | _line_statistics(words)
    )


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _feature_lists(texts: pa.Array) -> pa.Array:
    features = _feature_matrix(texts)
    return to_lists(features.ravel(), np.arange(len(features) + 1) * features.shape[1])


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _row_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _share(reduce_rows(np.add, values, offsets), np.diff(offsets))


def _is_among(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_class))[data]


def _byte_statistics(words: Words) -> dict[str, np.ndarray]:
    spans = pairwise(words.byte_offsets.tolist())
    counts = np.array(
        [np.bincount(words.data[start:stop], minlength=256) for start, stop in spans]
    )
    sizes = np.diff(words.byte_offsets)
    frequencies = _share(counts, sizes[:, None])
    return {
        **{
            f"{name}_share": _share(counts[:, list(byte_class)].sum(axis=1), sizes)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(frequencies * np.log2(frequencies + (counts == 0))).sum(
            axis=1
        ),
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    sizes = words.stops - words.starts
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.stops - 1]
    mean_size = _row_means(sizes, words.offsets)
    return {
        "log_words": np.log1p(words.counts),
        "log_word_size": np.log1p(mean_size),
        "log_word_size_variance": np.log1p(
            np.maximum(_row_means(sizes**2, words.offsets) - mean_size**2, 0)
        ),
        "log_longest_word": np.log1p(reduce_rows(np.maximum, sizes, words.offsets)),
        "short_word_share": _row_means(
            (sizes <= 3) & is_ascii_letter(first_bytes), words.offsets
        ),
        "capitalised_word_share": _row_means(
            _is_among(first_bytes, _BYTE_CLASSES["upper_case"]), words.offsets
        ),
        "non_word_share": _row_means(
            ~is_ascii_letter(first_bytes) & (first_bytes < 128), words.offsets
        ),
        "symbol_ending_share": _row_means(
            _is_among(last_bytes, _BYTE_CLASSES["symbol"]), words.offsets
        ),
        "sentence_ending_share": _row_means(
            _is_among(last_bytes, _SENTENCE_TERMINATORS), words.offsets
        ),
    }


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    run_starts = np.flatnonzero(sort_within_rows(words.hashes, words.offsets)[1])
    vocabulary_offsets = np.searchsorted(run_starts, words.offsets)
    top_word_count = reduce_rows(
        np.maximum, np.diff(run_starts, append=len(words.hashes)), vocabulary_offsets
    )
    is_consecutive_duplicate = (words.hashes == np.roll(words.hashes, -1)) & (
        words.remaining > 1
    )
    trigrams = HashSets.of(words.gram_hashes(3), words.offsets)
    return {
        "repeated_word_share": _share(
            words.counts - np.diff(vocabulary_offsets), words.counts
        ),
        "top_word_share": _share(np.maximum(top_word_count - 1, 0), words.counts),
        "stutter_share": _row_means(is_consecutive_duplicate, words.offsets),
        "repeated_trigram_share": _share(words.counts - trigrams.sizes, words.counts),
    }


def _line_statistics(words: Words) -> dict[str, np.ndarray]:
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    word_offsets = np.union1d(line_breaks, words.offsets)
    line_offsets = np.searchsorted(word_offsets, words.offsets)
    line_counts = np.diff(line_offsets)
    distinct_lines = HashSets.of(
        reduce_rows(np.add, words.hashes, word_offsets, np.uint64), line_offsets
    )
    last_bytes = words.data[words.stops[word_offsets[1:] - 1] - 1]
    return {
        "log_words_per_line": np.log1p(_share(words.counts, line_counts)),
        "repeated_line_share": _share(line_counts - distinct_lines.sizes, line_counts),
        "finished_line_share": _row_means(
            _is_among(last_bytes, _SENTENCE_TERMINATORS), line_offsets
        ),
    }
