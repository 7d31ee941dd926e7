"""Tests for the built-in jobs with nulls in every column, duplicate and extreme IDs, and conflicting column names."""

import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.near_duplicates import drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_near_duplicates_brute_force,
    generate_text,
    collect_unique_rows,
)
from tests.support import bag, write_tables

IDS = [-(2**63), *range(-100, 1_800, 100), 2**63 - 1]
TEXTS = dict(
    zip(
        IDS,
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(random.Random(seed // 2), 40) for seed in range(12)),
        ],
        strict=True,
    )
)
ROWS = [
    *TEXTS.items(),
    *[(1_000, TEXTS[1_000])] * 3,
    (None, None),
    (None, TEXTS[1_000]),
]
EVERY_ROW = [doc_id for doc_id, _ in ROWS]
EVERY_ID = IDS


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    def build_table(**columns: list) -> pa.Table:
        conflicting_columns = dict.fromkeys(
            ["score", "count", "kept", "ids", "length", "a.b", "_salt"], ["extra"]
        )
        return pa.table(
            {
                name: (values * len(ROWS))[: len(ROWS)]
                for name, values in (columns | conflicting_columns).items()
            }
        )

    texts = [text for _, text in ROWS]
    urls = [None, "", "https://example.com/a"]
    timestamps = [
        None,
        datetime(2022, 1, 1),
        datetime(2022, 6, 1),
        datetime(2023, 1, 1),
    ]
    tables = {
        "documents": build_table(doc_id=EVERY_ROW, text=texts),
        "labels": build_table(
            doc_id=EVERY_ROW, quality=[0, 1, None], toxic=[None, 0, 0, 1]
        ),
        "pages": build_table(page_id=EVERY_ROW, url=urls, html=texts),
        "embeddings": build_table(
            vec_id=EVERY_ROW, embedding=[[0.5, -1.0], [0.0, 0.0], [], [1.0]]
        ),
        "captures": build_table(page_id=EVERY_ROW, url=urls, fetched_at=timestamps),
        "url_lists": build_table(
            pattern=urls,
            action=["block", None],
            listed_at=timestamps[:3][::-1],
            expires_at=timestamps,
        ),
    }
    return write_tables(tmp_path_factory.mktemp("odd"), tables)


@pytest.mark.parametrize(
    ("job", "is_first_row", "expected"),
    [
        (queries.archive_pages, "true", EVERY_ROW),
        (queries.filter_urls, "true", EVERY_ROW),
        (queries.score_quality, "score BETWEEN 0 AND 1", EVERY_ROW),
        (queries.score_toxicity, "score BETWEEN 0 AND 1", EVERY_ROW),
        (queries.encode_and_decode, "true", EVERY_ROW),
        (queries.pack_sequences, "piece = 0", EVERY_ROW),
        (queries.group_near_duplicates, "true", EVERY_ID),
        (queries.trim_repeated_passages, "true", EVERY_ID),
        (queries.search_embeddings, "rank = 1", IDS[1:-1]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_do_not_drop_or_duplicate_rows(
    spark, odd_dir, job, is_first_row, expected
):
    assert Counter(
        row[0] for row in job(spark, odd_dir).where(is_first_row).collect()
    ) == Counter(expected)


def test_fingerprint_clusters_match_brute_force(spark, odd_dir):
    actual = collect_unique_rows(queries.fingerprint_documents(spark, odd_dir))
    assert {row[:-1] for row in actual} == find_near_duplicates_brute_force(
        TEXTS, "0.8"
    )
    fingerprints = {row[0]: row[-1] for row in actual}
    assert all(
        fingerprint == fingerprints[component_id]
        for _, _, component_id, _, fingerprint in actual
    )


def test_deduplication_preserves_rows_and_columns_for_skewed_ids(spark, as_if_large):
    skewed_df = spark.range(3_000).selectExpr(
        "id % 3 AS doc_id", "string(id % 3 DIV 2) AS text", "1 AS _salt"
    )
    assert bag(drop_near_duplicates(skewed_df)) == Counter(
        {(0, "0", 1): 1_000, (2, "1", 1): 1_000}
    )
