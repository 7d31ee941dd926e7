"""Size estimation and hot-key detection, used by operators to choose join and partitioning strategies."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

# Sampling only affects the choice of plan; results always cover every row.
_SAMPLE_FRACTION = 0.01
_SPLITS_PER_PARTITION = 2

_MAX_EXPANSION = 8
# Approximate upper bound on the ratio of in-memory hash table size to file size.
_HASH_TABLE_EXPANSION = 16

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return _sql_conf(rows).numShufflePartitions()


def scan_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of file bytes per scan task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def required_partitions(rows: DataFrame) -> int:
    """How many tasks must share the input of `rows` for each to hash about `spark.sql.files.maxPartitionBytes`.

    There is at least one per core. Input of unknown size gets the session's number of shuffle partitions.
    """
    spark = rows.sparkSession
    input_bytes = _input_size(rows)
    if input_bytes >= _sql_conf(rows).defaultSizeInBytes():
        return shuffle_partitions(rows)
    num_partitions = math.ceil(
        input_bytes * _HASH_TABLE_EXPANSION / scan_partition_bytes(spark)
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def max_broadcast_bytes(rows: DataFrame) -> int:
    """Return the in-memory size limit for a broadcast table, in bytes."""
    return _sql_conf(rows).autoBroadcastJoinThreshold() * _MAX_EXPANSION


def is_estimated_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark, going by compressed files, puts the rows within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        _size(rows._jdf.queryExecution().optimizedPlan())
        <= _sql_conf(rows).autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold and the measured size is within 8x of it."""
    return is_estimated_broadcastable(rows) and _measure_bytes(
        rows
    ) <= max_broadcast_bytes(rows)


def may_fit_broadcast(rows: DataFrame) -> bool:
    """Return whether the total input size is within the broadcast threshold, ignoring the estimated output size."""
    return _input_size(rows) <= _sql_conf(rows).autoBroadcastJoinThreshold()


def fits_one_task(rows: DataFrame) -> bool:
    """Whether all input of `rows` is within `spark.sql.adaptive.advisoryPartitionSizeInBytes`."""
    advisory_size = rows.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    to_bytes = getattr(
        rows.sparkSession._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return _input_size(rows) <= to_bytes(advisory_size)


def _measure_bytes(rows: DataFrame) -> int:
    """Measure the total size in bytes: each row's fixed width plus its string, binary and nested values."""
    if rows not in _size_cache:
        size_exprs = [f"{rows._jdf.schema().defaultSize()}L"]
        for field in rows.schema:
            if isinstance(field.dataType, StringType | BinaryType):
                size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
            elif isinstance(field.dataType, ArrayType | MapType | StructType):
                size_exprs.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
        _size_cache[rows] = (
            rows.coalesce(1)
            .selectExpr(f"sum({' + '.join(size_exprs)})")
            .collect()[0][0]
            or 0
        )
    return _size_cache[rows]


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def _sql_conf(rows: DataFrame) -> JavaObject:
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _size(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _input_size(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_size(leaves.apply(index)) for index in range(leaves.size()))


@dataclass(frozen=True)
class HotKeys:
    """Keys too frequent for a single task, identified by hash. `share` is their combined fraction of all rows."""

    columns: Sequence[str]
    hashes_by_pieces: Mapping[int, Sequence[int]]
    share: float

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self._is_among(chain.from_iterable(self.hashes_by_pieces.values()))

    def pieces(self) -> Column:
        """Return the number of salt buckets for the row's key, which is 1 unless the key is hot."""
        num_buckets = F.when(~self.is_hot(), 1)
        for count, hashes in self.hashes_by_pieces.items():
            num_buckets = num_buckets.when(self._is_among(hashes), count)
        return num_buckets

    def salt(self, rows: DataFrame) -> Column:
        """Return the salt bucket for each row. Unlike a random salt, it is stable across task retries.

        Hashing the input partition ID reads no columns, and spreads even identical rows at the
        granularity of their scan partitions. If the input has too few partitions to keep the cluster
        busy, all hashable columns are included in the hash as well.
        """
        num_tasks = min(
            shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
        )
        hashable_cols = [
            f"`{field.name}`" for field in rows.schema if _is_hashable(field.dataType)
        ]
        salt_inputs = (
            hashable_cols
            if _input_size(rows) < num_tasks * _sql_conf(rows).filesMaxPartitionBytes()
            else ()
        )
        return F.pmod(F.xxhash64(F.spark_partition_id(), *salt_inputs), self.pieces())

    def _is_among(self, hashes: Iterable[int]) -> Column:
        columns = ", ".join(f"`{name}`" for name in self.columns)
        literals = ", ".join(f"{h}L" for h in hashes)
        return F.expr(f"xxhash64({columns}) IN ({literals})")


class KeySample:
    """Detects hot keys for several sets of key columns in a single scan, run lazily on first use."""

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]) -> None:
        self._rows = rows
        self._key_sets = [tuple(columns) for columns in key_sets]

    def hot_keys(self, columns: Sequence[str]) -> HotKeys:
        """Return the keys, including null, that would fill more than half of an average shuffle partition.

        There are at most two per partition, regardless of data size. Input that fits in a single
        task has no hot keys and is not scanned.
        """
        key_set_index = self._key_sets.index(tuple(columns))
        frequent_keys = [key for key in self._frequent if key.key_set == key_set_index]
        # Round bucket counts up to powers of two so that each row is checked against only a few IN lists.
        hashes_by_bucket_count = defaultdict(list)
        for key in frequent_keys:
            hashes_by_bucket_count[2 ** math.ceil(math.log2(key.pieces))].append(
                key.hash
            )
        return HotKeys(
            columns, hashes_by_bucket_count, sum(key.share for key in frequent_keys)
        )

    @cached_property
    def _frequent(self) -> list[Row]:
        if fits_one_task(self._rows):
            return []
        hashes = F.posexplode(
            F.array(*(F.xxhash64(*columns) for columns in self._key_sets))
        ).alias("key_set", "hash")
        sample = self._rows.select(*dict.fromkeys(chain(*self._key_sets))).sample(
            _SAMPLE_FRACTION, seed=0
        )
        counts = sample.select(hashes).groupBy("key_set", "hash").count()
        share = (
            F.col("count") * len(self._key_sets) / counts.agg(F.sum("count")).scalar()
        )
        num_buckets = (
            F.col("share") * shuffle_partitions(self._rows) * _SPLITS_PER_PARTITION
        )
        return (
            counts.withColumn("share", share)
            .withColumn("pieces", num_buckets)
            .where("pieces > 1")
            .collect()
        )


class UniformKeySample(KeySample):
    """A no-op `KeySample` for data that, by construction, has only a few rows per key."""

    def hot_keys(self, columns: Sequence[str]) -> HotKeys:
        """Return an empty `HotKeys` without scanning the data."""
        return HotKeys(columns, {}, 0)


def find_hot_keys(rows: DataFrame | KeySample, columns: Sequence[str]) -> HotKeys:
    """Return the hot keys for one set of columns, as defined by `KeySample.hot_keys`."""
    return (rows if isinstance(rows, KeySample) else KeySample(rows, columns)).hot_keys(
        columns
    )
