"""Sample labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.sampling import bottom_k_sample
from starmart.llm.tasks import stored

MAX_EXAMPLES = 30_000


def in_fold(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Return whether the id belongs to `fold`, based on the CRC-32 of its string form modulo `num_folds`."""
    return F.crc32(doc_id.cast("string")) % num_folds == fold


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the `text` and `label` of up to `max_examples` labelled documents, sampled by id hash.

    `labels` has `doc_id` and `label` columns. Labels other than 0 and 1 (including null) and labels
    with no matching document are ignored. Conflicting labels for a document resolve to 1.
    """
    valid_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = stored(
        valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    sample = bottom_k_sample(
        matched_labels, "doc_id", max_examples, matched_labels.count()
    )
    # Safe to broadcast: the sample has at most `max_examples` rows and two numeric columns.
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
