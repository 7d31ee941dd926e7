"""Tests that bottom-k sampling matches sorting all rows by hash and taking the first k."""

import pytest
from pyspark.sql import functions as F

from starmart.llm.labels import sample_labelled_texts
from starmart.llm.sampling import bottom_k_sample
from tests.llm.support import documents, collect_unique_rows


@pytest.mark.parametrize(
    ("count", "size"), [(0, 5), (5, 5), (6, 5), (50_000, 0), (50_000, 1), (50_000, 300)]
)
def test_bottom_k_sample_selects_lowest_hashes(spark, count, size):
    df = spark.range(count, numPartitions=7)
    assert collect_unique_rows(
        bottom_k_sample(df, "id", size, count)
    ) == collect_unique_rows(df.orderBy(F.xxhash64("id")).limit(size))


def test_unmatched_labels_do_not_count_towards_sample_limit(spark):
    labels_df = spark.range(1_000).selectExpr("id AS doc_id", "id % 2 AS label")
    examples = collect_unique_rows(
        sample_labelled_texts(
            documents(spark, {doc_id: str(doc_id) for doc_id in range(400)}),
            labels_df,
            25,
        )
    )
    assert len(examples) == 25 and examples < {
        (doc_id, doc_id % 2, str(doc_id)) for doc_id in range(400)
    }
