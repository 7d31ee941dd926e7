"""Tests for deobfuscation and toxicity detection. The insults and their obfuscations are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.arrays import from_binary
from starmart.llm.character_model import (
    NUM_STATES,
    BYTE_TO_SYMBOL,
    NUM_SYMBOLS,
    count_ngrams,
    compute_smoothed_costs,
)
from starmart.llm.deobfuscation import get_substitutions, restore, viterbi_decode
from starmart.llm.toxicity import fit_toxicity_classifier
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text

INSULTS = ["nitwit", "blockhead", "buffoon"]
OBFUSCATIONS = {
    "n1tw1t": "nitwit",
    "N!TW!T!": "nitwit!",
    "bl0ckh3@d": "blockhead",
    "bl*ckhead": "blockhead",
    "n i t w i t": "nitwit",
    "n 1 t w 1 t,": "nitwit,",
    "b.l.o.c.k.h.e.a.d": "blockhead",
    "niiiiitwittt": "nitwit",
    "buffffoooooon": "buffoon",
    "nitwiit": "nitwit",
    "bblockheadd": "blockhead",
    "nniittwwiitt": "nitwit",
}
LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def costs():
    return compute_smoothed_costs(
        count_ngrams(
            pa.array(
                [
                    generate_text(random.Random(13), 5_000),
                    *INSULTS * 30,
                    "mp3 2024 " * 30,
                ]
            )
        )
    )


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_restores_obfuscated_words(costs, disguise):
    assert (
        restore(pa.array([f"bakemi {disguise} lorusa"]), costs)[0].as_py()
        == f"bakemi {OBFUSCATIONS[disguise]} lorusa"
    )


def test_restores_words_written_entirely_in_leetspeak():
    costs = compute_smoothed_costs(
        count_ngrams(
            pa.array([generate_text(random.Random(13), 5_000), "ass sot " * 30])
        )
    )
    assert restore(pa.array(["bakemi @$$ lorusa", "507"]), costs).to_pylist() == [
        "bakemi ass lorusa",
        "sot",
    ]


@pytest.mark.parametrize("letters_before", [*range(26, 33), 61, 1_021])
def test_restores_insult_at_any_offset_in_letter_spaced_text(costs, letters_before):
    letters = ("bakemilorusa" * 100)[-letters_before:] + "nitwit" + "lorusa"
    assert "nitwit" in restore(pa.array([" ".join(letters)]), costs)[0].as_py().split()


def test_restores_each_word_in_long_span_without_spaces(costs):
    words = [obfuscated for obfuscated in OBFUSCATIONS if " " not in obfuscated] * 50
    assert restore(pa.array([",".join(words)]), costs)[0].as_py() == ",".join(
        map(OBFUSCATIONS.get, words)
    )


def test_plain_text_is_only_lowercased(costs):
    texts = ["Bakemi, LORUSA!  mp3\nin 2024.", None, "", "n", "i", "t", "日本語 é"]
    assert restore(pa.array(texts), costs).to_pylist() == [
        (text or "").lower() for text in texts
    ]


def test_viterbi_finds_minimum_cost_path(costs):
    def compute_path_cost(path) -> float:
        total = sum(channel_cost for _, channel_cost in path)
        state = 0
        for symbol in [*(BYTE_TO_SYMBOL[byte] for byte, _ in path if byte >= 0), 0]:
            total += costs[state * NUM_SYMBOLS + symbol]
            state = (state * NUM_SYMBOLS + symbol) % NUM_STATES if symbol else 0
        return total

    rng = random.Random(14)
    spans = ["".join(rng.sample("nitwba10@*. !", 6)) for _ in range(60)]
    decoded = viterbi_decode(*from_binary(pa.array(spans)), costs).reshape(-1, 6)
    for span, decoded_bytes in zip(spans, decoded.tolist()):
        lattice = [get_substitutions(byte, 0) for byte in span.encode()]
        viterbi_path = [
            (byte, dict(arcs)[byte]) for byte, arcs in zip(decoded_bytes, lattice)
        ]
        assert compute_path_cost(viterbi_path) == pytest.approx(
            min(map(compute_path_cost, product(*lattice))), abs=1e-3
        )


def test_classifier_trained_on_plain_text_detects_obfuscations_at_any_position(spark):
    rng = random.Random(15)
    texts = {
        doc_id: generate_text(rng, 60) + f" {rng.choice(INSULTS)}" * (doc_id % 5 == 0)
        for doc_id in range(500)
    }
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 1),
        (450, None),
        (None, 1),
    ]
    classifier = fit_toxicity_classifier(
        documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )

    toxic = [
        f"{generate_text(rng, 30)} {obfuscated} {generate_text(rng, 5)}"
        for obfuscated in OBFUSCATIONS
    ]
    toxic += [f"{generate_text(rng, 100_000)} n1tw1t", "“buffoon”"]
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        "x1" * 50_000,
        *(generate_text(rng, 60) for _ in range(30)),
    ]
    scored_df = documents(spark, enumerate(toxic + clean)).select(
        classifier.score("text"), classifier.restore("text")
    )
    scores, restored = zip(*scored_df.collect())
    assert (np.array(scores) >= 0.3).tolist() == [True] * len(toxic) + [False] * len(
        clean
    )
    assert " nitwit " in restored[0] and restored[len(toxic)] == ""


def test_flags_repeated_stem_but_not_single_occurrence(spark):
    rng = random.Random(19)

    def generate_text_with_stem(occurrences: int) -> str:
        return " ".join(
            [
                generate_text(rng, 40),
                *(f"grum{generate_text(rng, 1)}" for _ in range(occurrences)),
            ]
        )

    texts = {
        doc_id: generate_text_with_stem([3, 1, 1, 0, 0, 0, 0, 0, 0, 0][doc_id % 10])
        for doc_id in range(300)
    }
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(200)], LABEL_SCHEMA
    )
    documents_df = documents(spark, texts)
    flagged_df = documents_df.where(
        fit_toxicity_classifier(documents_df, labels_df).score("text") >= 0.3
    ).where("doc_id >= 200")
    assert {row.doc_id for row in flagged_df.collect()} == set(range(200, 300, 10))


def test_score_defaults_to_half_without_training_data(spark):
    empty_df = documents(spark, {})
    classifier = fit_toxicity_classifier(
        empty_df, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert empty_df.select(classifier.score("text")).collect() == []
    assert documents(spark, {1: None}).select(classifier.score("text")).first()[
        0
    ] == pytest.approx(0.5)
