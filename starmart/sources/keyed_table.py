"""Merge-on-read tables with one row per key, where small upserts need little I/O."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.changes import latest_per_key
from starmart.operators.lookup import filter_by_keys
from starmart.sources.warehouse import Snapshot, Transaction

_REVISION = "revision"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read warehouse table whose files are sorted by key.

    Each upsert appends a new revision, and reads return the latest row per key. Revisions are
    compacted `fan_in` at a time, so a row is rewritten once per `fan_in`-fold increase in upserts.
    """

    name: str
    keys: tuple[str, ...]
    fan_in: int = 16

    def read(self, snapshot: Snapshot, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the key values in `only`."""
        df = snapshot.read(self.name)
        if only is not None:
            # A full key matches at most one row in each of the few uncompacted revisions.
            df = filter_by_keys(
                df, only, few_per_key=set(self.keys) <= set(only.columns)
            )
        return (self._latest(df) if snapshot.revisions(self.name) > 1 else df).drop(
            _REVISION
        )

    def upsert(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have unique keys, and return the written rows."""
        revision_df = df.withColumn(_REVISION, F.lit(txn.revisions(self.name)))
        written_df = txn.accumulate(
            self.name,
            revision_df,
            sort_by=self.keys,
            fan_in=self.fan_in,
            reduce=self._latest,
        )
        return written_df.drop(_REVISION)

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [_REVISION])
