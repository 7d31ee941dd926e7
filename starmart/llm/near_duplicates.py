"""Near-duplicate removal with SetSketch registers."""

from pyspark.sql import DataFrame

from starmart.llm.linking import BLOCK_SHINGLES, link_documents
from starmart.llm.set_sketch import SetSketch
from starmart.llm.tasks import stored
from starmart.llm.tiles import LinkRule
from starmart.operators.lookup import lookup


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = 5,
    miss_rate: float = 1e-6,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster `documents` (`doc_id`, `text`) that are connected by a Jaccard similarity of at least `threshold`.

    Candidates are generated from LSH bands of `band_rows` registers, pruned by the joint likelihood
    of all registers, and verified on the full sets of 64-bit shingle hashes. Each of the first two
    steps has a false negative rate of at most `miss_rate` for a pair exactly at the threshold.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    cluster) and `kept` (true for the document with that id). Text is split on ASCII whitespace and
    ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle; a
    null or blank text has no shingles and forms a singleton cluster. Null and duplicate ids are
    handled by `deduplicate_texts_by_id`. Other columns are ignored.
    """
    rule = LinkRule.of(SetSketch, threshold, shingle_words, band_rows, miss_rate)
    return link_documents(documents, rule, block_shingles)


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster. All columns are preserved."""
    duplicates = near_duplicate_classes(documents, threshold).where("NOT kept")
    duplicate_ids = duplicates.select(
        duplicates["doc_id"].cast(documents.schema["doc_id"].dataType)
    )
    return lookup(documents, stored(duplicate_ids), "doc_id", "anti")
