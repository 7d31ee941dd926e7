"""A toxicity classifier that is robust to obfuscated spelling.

Texts are first deobfuscated with a character model of the corpus (see `deobfuscation`), then scored
by sparse logistic regression on their words and word stems. A stem shared by several distinct words
in a text is a separate feature, since a single benign word may contain an abusive stem by chance.
Weights are non-negative, so no amount of surrounding benign text can dilute the score.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.additive_model import sigmoid
from starmart.llm.arrays import (
    find_sorted,
    from_binary,
    from_lists,
    sizes_to_offsets,
    sizes_to_row_indices,
    reduce_rows,
    to_lists,
)
from starmart.llm.character_model import (
    BOUNDARY_SYMBOL,
    BYTE_TO_SYMBOL,
    fit_character_model,
    translate,
)
from starmart.llm.deobfuscation import restore
from starmart.llm.labels import MAX_EXAMPLES, sample_labelled_texts
from starmart.llm.tasks import map_text_blocks, stored, make_text_udf
from starmart.llm.words import HashSets, Words, hash_spans, sort_within_rows

_STEM_BYTES = (4, 5, 6, 7, 8)
# UTF-8 sequence length by lead byte, for typographic quotes, dashes, spaces and emoji.
_MULTIBYTE_MARK_LENGTHS = {0xC2: 2, 0xE2: 3, 0xF0: 4}

# A candidate term must be this many times as frequent in toxic texts and pass a G-test at p = 0.001.
_MIN_LIFT, _MIN_G_STATISTIC = 4, 10.8
_L1_PENALTY, _L2_PENALTY = 0.1, 0.5
_TRAINING_PASSES = 40


@dataclass(frozen=True)
class Lexicon:
    """Log-odds weights in ascending order of term hash, plus the intercept for a text with no known terms."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        candidates: np.ndarray,
        hits: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> Self:
        """Fit by coordinate descent on regularized logistic loss. `hits` holds each example's candidate indices."""
        order = np.argsort(hits, kind="stable")
        rows_by_term = np.split(
            sizes_to_row_indices(np.diff(offsets))[order],
            np.searchsorted(hits[order], range(1, len(candidates))),
        )
        weights = np.zeros(len(candidates))
        log_odds = np.zeros(len(labels))
        intercept = 0.0
        terms_by_toxic_count = sorted(
            range(len(candidates)), key=lambda term: -labels[rows_by_term[term]].sum()
        )
        for _ in range(_TRAINING_PASSES):
            intercept += (
                step := _newton_step(labels, log_odds, _L2_PENALTY * intercept)
            )
            log_odds += step
            for term in terms_by_toxic_count:
                rows = rows_by_term[term]
                step = _newton_step(
                    labels[rows],
                    log_odds[rows],
                    _L1_PENALTY + _L2_PENALTY * weights[term],
                )
                step = max(step, -weights[term])
                weights[term] += step
                log_odds[rows] += step
        return cls(candidates[weights > 0], weights[weights > 0], intercept)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        hits, offsets = _lookup_terms(texts, self.terms)
        return sigmoid(
            self.intercept
            + np.bincount(
                sizes_to_row_indices(np.diff(offsets)), self.weights[hits], len(texts)
            )
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fixed-size character model and a lexicon trained on a bounded sample, both broadcast."""

    characters: Broadcast
    lexicon: Broadcast

    def restore(self, text: Column | str) -> Column:
        """Lowercase and deobfuscate the text. Null becomes an empty string."""
        return _deobfuscate(text, self.characters)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""

        def score_block(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.lexicon.value.probabilities(restore(texts, self.characters.value))
            )

        return make_text_udf(score_block, "double")(text)


def fit_toxicity_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityClassifier:
    """Fit the character model on the `text` of all `documents`, and the lexicon on `labels` (`doc_id`, `label`).

    Label 1 is toxic. At most `max_examples` labelled documents are used. Null labels and other columns
    are ignored, and duplicate documents count once. With no training examples, every text scores 0.5.
    """
    sc = documents.sparkSession.sparkContext
    character_model = sc.broadcast(fit_character_model(documents))
    examples = sample_labelled_texts(documents, labels, max_examples)
    examples = stored(
        examples.withColumn("text", _deobfuscate("text", character_model))
    )

    candidates = sc.broadcast(_select_candidate_terms(examples))
    hits = make_text_udf(
        lambda texts: to_lists(*_lookup_terms(texts, candidates.value)), "array<long>"
    )("text")
    sample = (
        examples.select("doc_id", "label", hits.alias("hits"))
        .toArrow()
        .sort_by("doc_id")
    )
    lexicon = Lexicon.fit(
        candidates.value, *from_lists(sample["hits"]), sample["label"].to_numpy()
    )
    return ToxicityClassifier(character_model, sc.broadcast(lexicon))


def _deobfuscate(text: Column | str, character_model: Broadcast) -> Column:
    return make_text_udf(lambda texts: restore(texts, character_model.value), "string")(
        text
    )


def _extract_terms(texts: pa.Array) -> HashSets:
    """Return hashes of the distinct words, stems and shared stems in each deobfuscated text."""
    data, byte_offsets = from_binary(texts)
    is_word_byte = translate(data, BYTE_TO_SYMBOL) != BOUNDARY_SYMBOL
    for lead_byte, size in _MULTIBYTE_MARK_LENGTHS.items():
        is_word_byte.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(size),
            False,
            mode="clip",
        )
    words = Words.where(is_word_byte, data, byte_offsets)

    unique_indices = np.unique(
        words.hashes + words.owners.view(np.uint64), return_index=True
    )[1]
    unique_indices.sort()
    starts = words.starts[unique_indices]
    sizes = words.stops[unique_indices] - words.starts[unique_indices]
    counts = 1 + np.searchsorted(_STEM_BYTES, sizes, side="right")
    offsets = sizes_to_offsets(counts)
    terms = np.repeat(~words.hashes[unique_indices], counts)
    for position, stem_bytes in enumerate(_STEM_BYTES, 1):
        stemmed = np.flatnonzero(counts > position)
        terms[offsets[stemmed] + position] = hash_spans(
            data, starts[stemmed], np.full(len(stemmed), stem_bytes)
        )
    return _with_repeats_marked(
        terms, offsets[np.searchsorted(unique_indices, words.offsets)]
    )


def _with_repeats_marked(terms: np.ndarray, offsets: np.ndarray) -> HashSets:
    """Deduplicate the hashes in each ragged row, adding `hash + 1` as a marker after each repeated hash."""
    terms, is_first = sort_within_rows(terms, offsets)
    is_second = ~is_first & np.roll(is_first, 1)
    keep_mask = is_first | is_second
    return HashSets(
        (terms + is_second)[keep_mask],
        sizes_to_offsets(reduce_rows(np.add, keep_mask, offsets)),
    )


def _lookup_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `vocabulary` indices of each deobfuscated text's terms, as ragged rows."""
    terms = _extract_terms(texts)
    indices = find_sorted(vocabulary, terms.values)
    matched = np.flatnonzero(indices >= 0)
    return indices[matched], np.searchsorted(matched, terms.offsets)


def _count_terms(block: pa.RecordBatch) -> pa.RecordBatch:
    terms = _extract_terms(block["text"])
    distinct, inverse, doc_counts = np.unique(
        terms.values, return_inverse=True, return_counts=True
    )
    toxic_counts = np.bincount(
        inverse[np.repeat(block["label"].to_numpy(), terms.sizes) == 1],
        minlength=len(distinct),
    )
    return pa.record_batch(
        {
            "term": distinct.view(np.int64),
            "toxic": toxic_counts,
            "clean": doc_counts - toxic_counts,
        }
    )


def _select_candidate_terms(examples: DataFrame) -> np.ndarray:
    """Select terms significantly associated with toxicity. All are counted, but only those selected are collected."""
    class_sizes = dict(examples.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return np.empty(0, np.uint64)
    toxic_rate = class_sizes[1] / (class_sizes[0] + class_sizes[1])
    counts = map_text_blocks(
        examples, _count_terms, "term long, toxic long, clean long"
    ).groupBy("term")
    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    g_statistic = 2 * sum(
        observed
        * F.log(F.greatest(observed, F.lit(1)) / ((n_toxic + n_clean) * expected_rate))
        for observed, expected_rate in (
            (n_toxic, toxic_rate),
            (n_clean, 1 - toxic_rate),
        )
    )
    is_candidate = (
        n_toxic * class_sizes[0] >= _MIN_LIFT * n_clean * class_sizes[1]
    ) & (g_statistic >= _MIN_G_STATISTIC)
    candidates = (
        counts.agg(is_candidate.alias("is_candidate")).where("is_candidate").toArrow()
    )
    return np.sort(candidates["term"].to_numpy().view(np.uint64))


def _newton_step(
    labels: np.ndarray, log_odds: np.ndarray, penalty_gradient: float
) -> float:
    probabilities = sigmoid(log_odds)
    step = (labels.sum() - probabilities.sum() - penalty_gradient) / (
        probabilities @ (1 - probabilities) + _L2_PENALTY
    )
    return min(max(float(step), -1.0), 1.0)
