"""Predefined corpus jobs that take `(spark, data_dir)` and read `documents`, `labels`, `pages` and `embeddings`.

The URL filter reads the `captures` and `url_lists` tables instead.
Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bpe import BytePairCodec
from starmart.llm.chunks import count_ids
from starmart.llm.documents import deduplicate_texts_by_id
from starmart.llm.fingerprints import fingerprint, find_similar_documents
from starmart.llm.labels import in_fold
from starmart.llm.near_duplicates import near_duplicate_classes
from starmart.llm.neighbours import quantize, top_k_neighbours
from starmart.llm.packing import split_documents, pack_pieces
from starmart.llm.quality import QualityClassifier, fit_quality_classifier
from starmart.llm.substrings import remove_repeated_spans
from starmart.llm.tasks import stored
from starmart.llm.tokenizer_files import token_ids
from starmart.llm.toxicity import ToxicityClassifier, fit_toxicity_classifier
from starmart.llm.url_lists import apply_url_rules
from starmart.llm.warc import read_archives, resolve_revisits, write_archives
from starmart.runtime import with_pushdown_barrier, scratch_folder

MIN_QUALITY = 0.5
MIN_TOXICITY = 0.3

# (number of folds, index of the fold held out from training)
_QUALITY_HOLDOUT = 3, 1
_TOXICITY_HOLDOUT = 4, 2
_CAPTURE_TIME = datetime(2023, 2, 1)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC, using revisit records for duplicate payloads, and return record metadata."""
    archive_dir = str(scratch_folder(spark, "archives"))
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, _CAPTURE_TIME)
    records = read_archives(spark, archive_dir).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
        "url",
        "record_id",
        "refers_to_id",
    )
    resolved = resolve_revisits(stored(records), "payload_bytes", "payload_digest")
    return resolved.drop("record_id", "refers_to_id")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    return _build_prediction_report(
        documents,
        train_quality_classifier(documents, data_dir).score("text"),
        _QUALITY_HOLDOUT,
        MIN_QUALITY,
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece, with a checksum of its token ids."""
    pieces = tokenize_and_split(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def trim_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and return word counts and a hash of the remaining words."""
    trimmed = remove_repeated_spans(read_table(spark, data_dir, "documents"), window=13)
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}+|[\t-\r]", " "))
    return trimmed.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_neighbours(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.85, marking the first in each cluster as the one to keep."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through byte-level BPE, returning the token count and hashes of the ids and decoded text."""
    codec = BytePairCodec.from_rank_file(
        spark, _tokenizer_path("byte_bpe_50k.tiktoken")
    )
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return with_pushdown_barrier(encoded).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    return _build_prediction_report(
        documents,
        train_toxicity_classifier(documents, data_dir).score("text"),
        _TOXICITY_HOLDOUT,
        MIN_TOXICITY,
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all `captures` (url, fetched_at) against the rules in effect at fetch time.

    The rules come from `url_lists` (pattern, action, listed_at, expires_at).
    """
    return apply_url_rules(
        read_table(spark, data_dir, "captures"),
        read_table(spark, data_dir, "url_lists"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash fingerprint and its cluster at a Jaccard similarity threshold of 0.8."""
    documents = read_table(spark, data_dir, "documents")
    fingerprints = deduplicate_texts_by_id(documents).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )
    return find_similar_documents(documents).join(fingerprints, "doc_id")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_classifier(documents: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a classifier on the quality labels in `data_dir`, excluding the held-out fold."""
    return fit_quality_classifier(
        documents,
        _labels(documents.sparkSession, data_dir, "quality", _QUALITY_HOLDOUT),
    )


def train_toxicity_classifier(
    documents: DataFrame, data_dir: str
) -> ToxicityClassifier:
    """Train a classifier on the toxicity labels in `data_dir`, excluding the held-out fold."""
    return fit_toxicity_classifier(
        documents, _labels(documents.sparkSession, data_dir, "toxic", _TOXICITY_HOLDOUT)
    )


def tokenize_and_split(documents: DataFrame) -> DataFrame:
    """Tokenize documents with the default vocabulary, append EOS id 0 and split them to fit the sequence length."""
    ids = token_ids(
        documents.sparkSession, _tokenizer_path("byte_bpe_50k.json"), "text"
    )
    return split_documents(documents.select("doc_id", ids.alias("ids")), end_id=0)


def _tokenizer_path(filename: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{filename}"


def _labels(
    spark: SparkSession, data_dir: str, label_column: str, holdout: tuple[int, int]
) -> DataFrame:
    train_labels = read_table(spark, data_dir, "labels").where(
        ~in_fold(F.col("doc_id"), *holdout)
    )
    return train_labels.select("doc_id", F.col(label_column).alias("label"))


def _build_prediction_report(
    documents: DataFrame, score: Column, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id",
        in_fold(F.col("doc_id"), *holdout).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
