"""Cluster similar documents with LSH banding, without enumerating the pairs in any bucket.

1. Documents with identical shingle sets are deduplicated to one representative.
2. The most central member of each LSH bucket becomes its pivot. Buckets with the same pivot form
   a group, so a document is shuffled to a few groups rather than once per band.
3. Each group is split into blocks of bounded size. One task links each block, including the pivot.
4. In multi-block groups, documents not yet connected to the pivot are compared against all other
   blocks, unless they have too many shingles unique to them to match anything in the group.

Candidates are never dropped because of bucket size, and every link is verified on the full sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import to_binary, to_lists
from starmart.llm.documents import deduplicate_texts_by_id
from starmart.llm.tasks import map_groups, map_text_blocks, stored, materialize_result
from starmart.llm.tiles import LinkRule, link_tile
from starmart.llm.words import shingle_sets
from starmart.operators.components import connected_components
from starmart.operators.lookup import lookup

BLOCK_SHINGLES = 1_000_000

# Per-row overhead added to each document's weight, so a block's row count is bounded too.
_ROW_SHINGLES = 1_000
_TILE_COLUMNS = "pivot", "doc_id", "sketch", "shingles"
_FOREST_SCHEMA = "pivot long, doc_id long, root long"


def link_documents(
    documents: DataFrame, rule: LinkRule, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Cluster similar documents and return `doc_id`, `n_shingles`, `component_id` and `kept` for each."""
    return materialize_result(
        documents.sparkSession,
        partial(
            _assign_components, deduplicate_texts_by_id(documents), rule, block_shingles
        ),
    )


def _assign_components(
    texts: DataFrame, rule: LinkRule, block_shingles: int
) -> DataFrame:
    schema = "doc_id long, n_shingles long, content binary, sketch binary"
    sketches = stored(map_text_blocks(texts, partial(_sketch_block, rule=rule), schema))
    representatives = stored(
        sketches.where("n_shingles > 0")
        .groupBy("content", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
    )
    links = _find_links(texts, representatives, rule, block_shingles)
    roots = connected_components(links.select("doc_id", "root"))

    duplicated = (
        representatives.where("copies > 1")
        .select("content", F.col("doc_id").alias("node"))
        .join(roots, "node", "left")
    )
    roots_by_content = duplicated.select(
        "content", F.coalesce("root", "node").alias("copied_root")
    )
    with_roots = lookup(
        sketches.drop("sketch"), stored(roots_by_content), "content", "left"
    )
    with_roots = with_roots.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    component_id = F.coalesce("copied_root", "root", "doc_id")
    return with_roots.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _sketch_block(block: pa.RecordBatch, rule: LinkRule) -> pa.RecordBatch:
    sets = shingle_sets(block["text"], rule.shingle_words)
    content_hashes = pa.array(
        [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
    )
    columns = (
        block["doc_id"],
        sets.sizes,
        content_hashes,
        to_binary(rule.sketcher.sketch(sets)),
    )
    return pa.record_batch(list(columns), ["doc_id", "n_shingles", "content", "sketch"])


def _with_shingle_sets(block: pa.RecordBatch, rule: LinkRule) -> pa.RecordBatch:
    sets = shingle_sets(block["text"], rule.shingle_words)
    return block.drop_columns("text").append_column(
        "shingles", to_lists(sets.values.view(np.int64), sets.offsets)
    )


def _find_links(
    texts: DataFrame, representatives: DataFrame, rule: LinkRule, block_shingles: int
) -> DataFrame:
    memberships = stored(_build_pivot_groups(representatives, rule))
    weight = F.sum(F.col("n_shingles") + _ROW_SHINGLES)
    groups = stored(
        memberships.groupBy("pivot").agg(
            F.ceil(weight / block_shingles).alias("blocks")
        )
    )
    candidates = lookup(memberships, groups, "pivot").join(
        representatives.select("doc_id", "sketch"), "doc_id"
    )
    with_texts = candidates.join(texts, "doc_id").select(
        "pivot", "blocks", "doc_id", "n_shingles", "sketch", "text"
    )
    schema = "pivot long, blocks long, doc_id long, n_shingles long, sketch binary, shingles array<long>"
    members = stored(
        map_text_blocks(with_texts, partial(_with_shingle_sets, rule=rule), schema)
    )

    is_pivot = F.col("doc_id") == F.col("pivot")
    all_block_ids = F.sequence(F.lit(0), F.col("blocks") - 1)
    block_id = F.explode(
        F.when(is_pivot, all_block_ids).otherwise(F.array(_block_id(F.col("blocks"))))
    )
    block_members = members.select(
        *_TILE_COLUMNS, is_pivot.alias("is_settled"), block_id.alias("side")
    )
    links = stored(
        map_groups(
            block_members,
            ["pivot", "side"],
            partial(link_tile, rule=rule),
            _FOREST_SCHEMA,
        )
    )
    if groups.where("blocks > 1").isEmpty():
        return links

    linked_to_pivot = links.where("root = pivot").select(
        "pivot", "doc_id", F.lit(True).alias("is_settled")
    )
    multi_block_members = members.where("blocks > 1").join(
        linked_to_pivot, ["pivot", "doc_id"], "left"
    )
    multi_block_members = multi_block_members.withColumn(
        "is_settled", F.coalesce("is_settled", is_pivot)
    )
    linkable = stored(
        _filter_linkable(multi_block_members, members.where("blocks > 1"), rule)
    )
    return links.unionByName(_link_across_blocks(linkable, rule, block_shingles))


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _build_pivot_groups(representatives: DataFrame, rule: LinkRule) -> DataFrame:
    """Return distinct (`pivot`, `doc_id`, `n_shingles`) rows for all documents that share an LSH bucket."""
    band_bytes = rule.sketcher.width // rule.bands * rule.sketcher.dtype.itemsize
    keys = (
        f"xxhash64({band}, substring(sketch, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(rule.bands)
    )
    entries = representatives.selectExpr(
        "doc_id", "n_shingles", f"explode(array({', '.join(keys)})) AS bucket"
    )
    collisions = lookup(
        entries, stored(entries.groupBy("bucket").count().where("count > 1")), "bucket"
    )
    # Choose pivots by total bucket size, which is highest for the document that the others were copied from.
    collisions = stored(
        collisions.withColumn(
            "company", F.sum("count").over(Window.partitionBy("doc_id"))
        ).drop("count")
    )
    pivots = collisions.groupBy("bucket").agg(
        F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("pivot")
    )
    return (
        lookup(collisions, pivots, "bucket")
        .select("pivot", "doc_id", "n_shingles")
        .distinct()
    )


def _filter_linkable(
    candidates: DataFrame, members: DataFrame, rule: LinkRule
) -> DataFrame:
    """Keep candidates that share enough shingles with their group to form a link, adding that count as `n_shared`."""
    by_shingle = members.select(
        "pivot", "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("pivot", "shingle")
    unshared = by_shingle.agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    ).where("holders = 1")
    with_counts = candidates.join(
        unshared.groupBy("pivot", "doc_id").count(), ["pivot", "doc_id"], "left"
    )
    with_counts = with_counts.withColumn(
        "n_shared", F.col("n_shingles") - F.coalesce("count", F.lit(0))
    )
    return with_counts.where(
        rule.is_met(F.col("n_shared"), F.col("n_shingles"), F.col("n_shared"))
    ).drop("count", "blocks")


def _link_across_blocks(
    members: DataFrame, rule: LinkRule, block_shingles: int
) -> DataFrame:
    """Compare each block of unsettled documents with every block in its group.

    Settled documents are already connected to the pivot, so pairs of settled blocks are skipped.
    """
    min_sizes = stored(
        members.groupBy("pivot").agg(F.min("n_shingles").alias("smallest"))
    )
    members = lookup(members, min_sizes, "pivot")
    members = members.where(
        rule.is_met(F.col("n_shared"), F.col("n_shingles"), F.col("smallest"))
    )

    weight = (F.col("n_shingles") + _ROW_SHINGLES) / block_shingles
    is_settled = F.col("is_settled")
    groups = members.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(~is_settled, weight))).alias("open_blocks"),
        F.ceil(F.sum(F.when(is_settled, weight).otherwise(0))).alias("settled_blocks"),
    )
    members = lookup(members, stored(groups.where("open_blocks > 0")), "pivot")

    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    block_id = F.when(is_settled, open_blocks + _block_id(settled_blocks)).otherwise(
        _block_id(open_blocks)
    )
    other_block_ids = F.sequence(
        F.lit(0),
        F.when(is_settled, open_blocks).otherwise(open_blocks + settled_blocks) - 1,
    )
    paired = members.select(
        *_TILE_COLUMNS,
        is_settled,
        block_id.alias("side"),
        F.explode(other_block_ids).alias("partner"),
    )
    tiles = paired.withColumns(
        {"low": F.least("side", "partner"), "high": F.greatest("side", "partner")}
    )
    return map_groups(
        tiles, ["pivot", "low", "high"], partial(link_tile, rule=rule), _FOREST_SCHEMA
    )
