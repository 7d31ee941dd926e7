"""Tests for the built-in corpus jobs on the shared test tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starmart.llm import queries, statements
from tests.llm.support import collect_unique_rows, get_tokenizer_path
from tests.support import bag, connect_duckdb, write_tables


@pytest.fixture(scope="module")
def tokenized(tables_dir) -> dict[int, tuple[str, np.ndarray]]:
    table = pq.read_table(f"{tables_dir}/documents.parquet").to_pydict()
    encodings = Tokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json")
    ).encode_batch_fast(table["text"])
    return dict(
        zip(
            table["doc_id"],
            zip(
                table["text"], (np.array(encoding.ids, "<u4") for encoding in encodings)
            ),
        )
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archive_pages, statements.ARCHIVED_PAGES),
        (queries.trim_repeated_passages, statements.TRIMMED_DOCUMENTS),
        (queries.search_embeddings, statements.NEAREST_EMBEDDINGS),
        (queries.group_near_duplicates, statements.NEAR_DUPLICATE_CLASSES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_reference_sql(spark, tables_dir, query, statement):
    result_df = query(spark, tables_dir)
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert bag(result_df) == Counter(expected.fetchall())


def test_token_id_and_decoded_text_digests_match_reference(
    spark, tables_dir, tokenized
):
    assert collect_unique_rows(queries.encode_and_decode(spark, tables_dir)) == {
        (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, (text, ids) in tokenized.items()
    }


def test_packing_reaches_lower_bound(spark, tables_dir, tokenized):
    pieces = (
        queries.pack_sequences(spark, tables_dir)
        .sort("sequence_id", "offset")
        .collect()
    )
    sequence_lengths = Counter()
    for piece in pieces:
        ids = np.pad(tokenized[piece.doc_id][1], (0, 1))[
            piece.start : piece.start + piece.length
        ]
        assert (piece.ids_crc32, piece.offset) == (
            zlib.crc32(ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(
        len(ids) + 1 for _, ids in tokenized.values()
    )
    assert max(sequence_lengths.values()) == 2048 and len(sequence_lengths) == -(
        -sequence_lengths.total() // 2048
    )


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(queries.score_quality, "quality", 0), (queries.score_toxicity, "toxic", 1)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tables_dir, tmp_path, query, label, rare
):
    large_tables_dir = Path(tables_dir).with_name("sf0.1")
    scored = query(spark, str(large_tables_dir)).toArrow().sort_by("doc_id")
    labelled = scored.join(
        pq.read_table(large_tables_dir / "labels.parquet"), "doc_id", join_type="inner"
    )
    is_held_out = labelled["held_out"].to_numpy()
    actual, predicted = (
        labelled[name].to_numpy()[is_held_out] == rare for name in (label, "predicted")
    )
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) > 0.9

    train_labels = labelled.filter(~is_held_out).select(["doc_id", label])
    train_dir = write_tables(
        tmp_path,
        {
            "documents": pq.read_table(large_tables_dir / "documents.parquet"),
            "labels": train_labels,
        },
    )
    assert query(spark, train_dir).toArrow().sort_by("doc_id").equals(scored)
