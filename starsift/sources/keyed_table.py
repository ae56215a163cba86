"""A merge-on-read table that supports upserts without a full rewrite each time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.sources import bucketed
from starsift.sources.small_tables import broadcast_if_small
from starsift.sources.store import Store


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as a snapshot plus subsequent change sets.

    An upsert writes only the changed rows. Once ``max_change_sets`` accumulate, they are compacted
    into a new snapshot. A row matching the SQL predicate ``removed_when`` is a tombstone that
    deletes its key. Keys must not be null.

    A table created with ``buckets`` keeps its snapshots bucketed by key. Reads then shuffle only
    the changes, regardless of their size.
    """

    store: Store
    name: str
    key: Sequence[str]
    removed_when: str = "false"
    max_change_sets: int = 24
    buckets: int | None = None

    @property
    def _snapshots(self) -> str:
        return f"{self.name}/snapshots"

    @property
    def _changes(self) -> str:
        return f"{self.name}/changes"

    def version(self) -> int:
        """Return the version of the last committed upsert, or -1 if there is none."""
        return max(map(self.store.latest_version, (self._snapshots, self._changes)))

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return self.store.has(self._snapshots)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys.

        An upsert whose ``version`` is already committed is skipped, so a stream can pass its
        batch id to make replays idempotent.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        if latest_version < 0:
            self._write_snapshot(df, version, self.buckets)
            return
        self.store.write(self._changes, df, version=version)
        if len(self._pending()) >= self.max_change_sets:
            num_buckets = bucketed.bucket_count(
                self.store.spark, self.store.current(self._snapshots)
            )
            self._write_snapshot(self.read(), version, num_buckets)

    def read(self) -> DataFrame:
        """Read the table as of its last committed upsert."""
        return self._resolve(lambda df: df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the keys in ``keys_df``. Small key sets avoid a table shuffle."""
        keys = broadcast_if_small(keys_df.select(*self.key).distinct())
        return self._resolve(lambda df: df.join(keys, list(self.key), "left_semi"))

    def _write_snapshot(
        self, df: DataFrame, version: int, num_buckets: int | None
    ) -> None:
        with self.store.publish(self._snapshots, version) as folder:
            bucketed.write(df, folder, self.key, num_buckets)

    def _resolve(self, filter_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        spark = self.store.spark
        table = filter_rows(
            bucketed.read(spark, self.store.current(self._snapshots), self.key)
        )
        reader = spark.read.schema(table.schema)
        change_sets = [
            reader.parquet(folder).withColumn("_version", F.lit(version))
            for version, folder in self._pending()
        ]
        if change_sets:
            changes = filter_rows(reduce(DataFrame.unionByName, change_sets))
            unchanged = table.join(
                changes.select(*self.key), list(self.key), "left_anti"
            )
            if len(change_sets) > 1:
                latest_row = F.max_by(F.struct(*table.columns), "_version").alias("row")
                changes = changes.groupBy(*self.key).agg(latest_row).select("row.*")
            table = changes.select(*table.columns).unionByName(unchanged)
        return table.filter(~F.expr(self.removed_when))

    def _pending(self) -> list[tuple[int, str]]:
        """Return the version and folder of each change set newer than the snapshot."""
        snapshot_version = self.store.latest_version(self._snapshots)
        return list(
            takewhile(
                lambda v: v[0] > snapshot_version,
                self.store.newest_first(self._changes),
            )
        )
