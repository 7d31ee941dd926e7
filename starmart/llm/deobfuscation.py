"""Normalize leetspeak, spaced-out letters and repeated letters with noisy-channel decoding.

Each character of a suspicious span can be kept, replaced with a lookalike letter, or deleted.
The Viterbi algorithm picks the path through that lattice with the lowest sum of channel costs and
character-model costs. Decoding is vectorized over all spans in a batch, one character per step.
A span is split only where all its paths converge, so decoding is exact for spans of any length.
A word without a lookalike, a separator or a repeated letter has only one path and is copied as is.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    reduce_rows,
    run_offsets,
    starts_run,
    to_binary,
)
from starmart.llm.character_model import (
    BOUNDARY_SYMBOL,
    NGRAM_ORDER,
    NUM_STATES,
    BYTE_TO_SYMBOL,
    NUM_SYMBOLS,
    translate,
)
from starmart.llm.words import Words, is_non_whitespace

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*"
# Lookalikes that are far more often plain punctuation when they end a word.
_TRAILING_PUNCTUATION = "!*|"

# Channel costs in nats: replace a lookalike, delete a separator, delete a doubled letter, delete from a longer run.
_SUBSTITUTION = 0.7
_SPACING = 0.7
_DOUBLING = 4.0
_STRETCHING = 1.0
# Negative log-probability of a uniform choice among the 32 ASCII punctuation marks.
_BARE_MARK_PENALTY = np.log(32)

_SKIP = -1
_MIN_SPACED_LETTERS = 3

_LETTER, _SIGN, _FINAL_SIGN = 1, 2, 4
_BYTE_FLAGS = bytes(
    _LETTER * (byte >= 0x80 or chr(byte).isalpha())
    + _SIGN * (chr(byte) in LOOKALIKES)
    + _FINAL_SIGN * (chr(byte) in LOOKALIKES and chr(byte) not in _TRAILING_PUNCTUATION)
    for byte in range(256)
)


def get_substitutions(byte: int, repeat_level: int) -> list[tuple[int, float]]:
    """Return the candidate (output byte, channel cost) pairs for a byte, where -1 means deletion.

    `repeat_level` is 0 if the byte differs from the previous one, 1 if it doubles it, and 2 in a longer run.
    """
    char = chr(byte)
    candidates = [
        (byte, 0.0),
        *((ord(letter), _SUBSTITUTION) for letter in LOOKALIKES.get(char, "")),
    ]
    if char in SEPARATORS:
        candidates.append((_SKIP, _SPACING))
    elif repeat_level and char.isascii() and (char.isalpha() or char in LOOKALIKES):
        candidates.append((_SKIP, _DOUBLING if repeat_level == 1 else _STRETCHING))
    return candidates


_SUBSTITUTIONS = [
    get_substitutions(byte, repeat) for repeat in range(3) for byte in range(256)
]
_ARC_COUNTS = np.array([len(arcs) for arcs in _SUBSTITUTIONS])
_ARC_STARTS = sizes_to_offsets(_ARC_COUNTS)
_ARC_BYTES = np.array([byte for arcs in _SUBSTITUTIONS for byte, _ in arcs], np.int16)
_ARC_COSTS = np.array([cost for arcs in _SUBSTITUTIONS for _, cost in arcs], np.float32)
_ARC_SYMBOLS = np.frombuffer(BYTE_TO_SYMBOL, np.uint8)[_ARC_BYTES]
# Whether each byte has multiple candidates: on its own, and when it repeats the previous byte.
_FORKS_ALONE, _FORKS_REPEATED = (
    (_ARC_COUNTS[start : start + 256] > 1).tobytes() for start in (0, 256)
)


def restore(texts: pa.Array, costs: np.ndarray) -> pa.StringArray:
    """Lowercase the texts and restore their most likely spelling under a character model. Nulls become empty."""
    words = Words.of(pc.utf8_lower(texts))
    starts, sizes = _find_suspicious_spans(words)
    positions = concat_ranges(starts, sizes)
    spans = to_binary(
        words.data[positions], sizes_to_offsets(sizes)
    ).dictionary_encode()
    distinct_spans, offsets = from_binary(spans.dictionary)
    decoded = viterbi_decode(
        distinct_spans, offsets, costs, _bare_mark_mask(distinct_spans, offsets)
    )
    decoded = decoded[concat_ranges(offsets[spans.indices.to_numpy()], sizes)]

    data = words.data.copy()
    skipped = positions[decoded == _SKIP]
    data[positions] = decoded
    offsets = words.byte_offsets - np.searchsorted(skipped, words.byte_offsets)
    return to_binary(np.delete(data, skipped), offsets).view(pa.string())


def viterbi_decode(
    data: np.ndarray,
    offsets: np.ndarray,
    costs: np.ndarray,
    penalty_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Decode ragged, non-empty spans, returning the output for each byte on its span's lowest-cost path.

    Punctuation marks flagged in `penalty_mask` are penalized when they decode to themselves.
    """
    arc_keys = data + 256 * _repeat_levels(data, offsets)
    positions, states = _find_convergence_points(
        data, offsets, _ARC_COUNTS[arc_keys] == 1
    )
    # The end-of-word cost is the same for all paths at a convergence point, so each segment can be treated as a span.
    is_span_end = np.zeros(len(data), bool)
    is_span_end[positions - 1] = True

    backpointers, path_costs = np.zeros_like(positions), np.zeros(len(positions))
    steps = []
    while len(positions):
        counts = _ARC_COUNTS[arc_keys[positions]]
        parents = sizes_to_row_indices(counts)
        arcs = concat_ranges(_ARC_STARTS[arc_keys[positions]], counts)
        positions, states, symbols, emits = (
            positions[parents],
            states[parents],
            _ARC_SYMBOLS[arcs],
            _ARC_BYTES[arcs] != _SKIP,
        )
        ngrams = states * NUM_SYMBOLS + symbols
        states = np.where(
            emits, ngrams % NUM_STATES * (symbols != BOUNDARY_SYMBOL), states
        )
        is_final = is_span_end[positions]
        path_costs = (
            path_costs[parents]
            + _ARC_COSTS[arcs]
            + emits * costs[ngrams]
            + is_final * costs[states * NUM_SYMBOLS]
        )
        if penalty_mask is not None:
            path_costs += _BARE_MARK_PENALTY * (
                penalty_mask[positions] & emits & (symbols == BOUNDARY_SYMBOL)
            )

        best = _argmin_by_key(positions * NUM_STATES + states * ~is_final, path_costs)
        steps.append(
            (positions[best], _ARC_BYTES[arcs[best]], backpointers[parents[best]])
        )
        backpointers = np.flatnonzero(~is_final[best])
        positions, states, path_costs = (
            column[best[backpointers]] for column in (positions + 1, states, path_costs)
        )

    decoded = np.empty(len(data), np.int16)
    path_indices = np.empty(0, np.int64)
    for positions, emitted, backpointers in reversed(steps):
        path_indices = np.append(path_indices, np.flatnonzero(is_span_end[positions]))
        decoded[positions[path_indices]] = emitted[path_indices]
        path_indices = backpointers[path_indices]
    return decoded


def _find_convergence_points(
    data: np.ndarray, offsets: np.ndarray, is_unambiguous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions that every path reaches in the same state, along with those states.

    A position qualifies if the preceding bytes are unambiguous (have a single candidate) back to
    the start of the span, a word boundary or the full n-gram context length.
    """
    symbols = translate(data, BYTE_TO_SYMBOL).astype(np.int32)
    is_word_start = np.roll(is_unambiguous & (symbols == BOUNDARY_SYMBOL), 1)
    is_word_start[offsets[:-1]] = True
    is_converged = np.ones(len(data), bool)
    states = np.zeros_like(symbols)
    for _ in range(NGRAM_ORDER - 1):
        is_converged = is_word_start | np.roll(is_converged & is_unambiguous, 1)
        states = np.roll(states * NUM_SYMBOLS + symbols, 1) * ~is_word_start
    return np.flatnonzero(is_converged), states[is_converged]


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    keys, costs = keys[order], costs[order]
    runs = run_offsets(keys)
    min_indices = np.flatnonzero(
        costs == np.repeat(np.minimum.reduceat(costs, runs[:-1]), np.diff(runs))
    )
    return order[min_indices[starts_run(keys[min_indices])]]


def _bare_mark_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the lookalikes in spans that have no letters and at least two distinct lookalikes.

    Characters in `_TRAILING_PUNCTUATION` are never flagged. The character model assigns zero cost
    to a run of punctuation, so without a penalty no word could score better.
    """
    flags = translate(data, _BYTE_FLAGS)
    is_lookalike = flags & _SIGN > 0
    min_lookalike = reduce_rows(np.minimum, np.where(is_lookalike, data, 255), offsets)
    is_mixed = min_lookalike < reduce_rows(np.maximum, data * is_lookalike, offsets)
    has_letter = reduce_rows(np.maximum, flags & _LETTER, offsets) > 0
    return np.repeat(is_mixed & ~has_letter, np.diff(offsets)) & (
        flags & _FINAL_SIGN > 0
    )


def _repeat_levels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    runs = run_offsets(data, sizes_to_row_indices(np.diff(offsets)))
    levels = np.repeat(np.minimum(np.diff(runs) - 1, 2), np.diff(runs))
    levels[runs[:-1]] = 0
    return levels


def _find_suspicious_spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and sizes of ambiguous words and runs of single letters, in text order."""
    flags = translate(words.data, _BYTE_FLAGS)
    sizes = words.stops - words.starts
    # The last letter in a spaced-out run may be followed by a punctuation mark.
    is_single = (sizes == 1) | (
        (sizes == 2) & (flags[words.stops - 1] & (_LETTER | _FINAL_SIGN) == 0)
    )
    singles = np.flatnonzero(is_single & (flags[words.starts] & (_LETTER | _SIGN) > 0))
    runs = run_offsets(
        singles - np.arange(len(singles)),
        np.searchsorted(words.offsets, singles, side="right"),
    )
    is_spaced = np.diff(runs) >= _MIN_SPACED_LETTERS
    first_words = singles[runs[:-1][is_spaced]]
    last_words = singles[runs[1:][is_spaced] - 1]

    ambiguous_words = np.searchsorted(
        words.stops, _find_ambiguous_bytes(words), side="right"
    )
    ambiguous_words = np.setdiff1d(
        ambiguous_words, concat_ranges(first_words, last_words - first_words + 1)
    )
    starts = words.starts[np.sort(np.append(ambiguous_words, first_words))]
    stops = words.stops[np.sort(np.append(ambiguous_words, last_words))]
    return starts, stops - starts


def _find_ambiguous_bytes(words: Words) -> np.ndarray:
    """Return the positions of non-whitespace bytes that have more than one candidate decoding."""
    data = words.data
    is_repeat = ~starts_run(data)
    is_repeat[words.starts] = False
    is_ambiguous = translate(data, _FORKS_ALONE) | (
        translate(data, _FORKS_REPEATED) & is_repeat
    )
    return np.flatnonzero(is_ambiguous & is_non_whitespace(data))
