"""Synthetic text data and pure Python reference implementations of the corpus operators."""

import os
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations, product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "  Two words   and\x1cmore\u0085 \n\n ",
    "it's I'LL they've 'd 12,345.6 x2y <|endoftext|>",
    "naïve ÉCOLE İstanbul é 日本語のテキスト 🙂🙂 \x00",
    "a" * 5_000,
    "ab " * 3_000,
]

_VOCABULARY = [
    "".join(parts)
    for parts in product(["ba", "ke", "mi", "lo", "ru", "sa", "te", "no"], repeat=3)
]
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "start anchor bucket pivot content count label score size row rank lane position at pattern cell id".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    return " ".join(
        rng.choice(_VOCABULARY) + ("." if i % 9 == 8 else "") for i in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and extra columns that collide with the operators' internal names."""
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add constant columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in _CONFLICTING_COLUMNS})


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer vocabulary."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None) -> set[tuple]:
    """Return the distinct five-word shingles after ASCII lowercasing. Texts of one to four words yield one shingle."""
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_near_duplicates_brute_force(
    texts: Mapping[int, str | None], threshold: str
) -> set[tuple]:
    """Return the expected near-duplicate search results using all-pairs Jaccard similarity."""
    shingles = {doc_id: shingles_of(text) for doc_id, text in texts.items()}
    neighbours = defaultdict(set)
    for left, right in combinations(shingles, 2):
        if shingles[left] and len(shingles[left] & shingles[right]) >= Fraction(
            threshold
        ) * len(shingles[left] | shingles[right]):
            neighbours[left].add(right)
            neighbours[right].add(left)
    roots = {}
    for root in sorted(shingles):
        frontier = [root]
        while frontier:
            if (doc_id := frontier.pop()) not in roots:
                roots[doc_id] = root
                frontier.extend(neighbours[doc_id])
    return {
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def collect_unique_rows(df: DataFrame) -> set[tuple]:
    """Collect the rows as a set of tuples, asserting that there are no duplicates."""
    rows = [tuple(row) for row in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)
