"""Current tables in parts: staged batches are merged into the parts that they change.

Keys are spread over parts by hash.  A compaction at batch ``n`` folds the batches staged since the
last one into new versions of the parts they touch, ``base/part=P/version=N``; all other parts stay
as they are.  It takes effect when its list of parts and versions is written, so one that
is cut short leaves the table as it was, and its retry writes the same folders again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rsvpflow.streaming.stores import batch_folder, batch_ids, read_batches, remove_folders, write_batch

PART_VERSIONS = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("version", T.LongType())])
Fold = Callable[..., DataFrame]


def part_folder(store: str, part: int, version: int) -> str:
    return f"{store.rstrip('/')}/base/part={part}/version={version}"


def compactions(spark: SparkSession, store: str, below: int | None = None) -> list[int]:
    """The batches at which the table was compacted, in order."""
    return [i for i in batch_ids(spark, f"{store}/parts") if below is None or i < below]


def part_versions(spark: SparkSession, store: str, compaction: int) -> dict[int, int]:
    """The version of every part after a compaction; as many rows as the table has parts."""
    rows = read_batches(spark, f"{store}/parts", PART_VERSIONS, [compaction])
    return {r["part"]: r["version"] for r in rows.collect()}


def folded(spark: SparkSession, store: str, schema: T.StructType, fold: Fold, base: DataFrame | None) -> DataFrame:
    """The table now: its parts (before the first compaction, the starting table ``base``) and the batches after them."""
    done = compactions(spark, store)
    since = done[-1] if done else -1
    if done:
        base = _read_parts(spark, store, schema, part_versions(spark, store, since))
    staged = [i for i in batch_ids(spark, f"{store}/updates") if i > since]
    return fold(read_batches(spark, f"{store}/updates", schema, staged), base)


def _read_parts(spark: SparkSession, store: str, schema: T.StructType, versions: dict[int, int]) -> DataFrame | None:
    folders = [part_folder(store, part, version) for part, version in sorted(versions.items())]
    return spark.read.schema(schema).parquet(*folders) if folders else None


@dataclass
class Compactor:
    """Compacts the table of a store every ``every`` batches (0: never) and removes what no reader needs any more.

    ``parts`` is fixed for the life of a store; choose it so that one part fits a task.
    """

    store: str
    schema: T.StructType
    keys: Sequence[str]
    fold: Fold
    base: DataFrame | None
    every: int
    parts: int = 64
    _own: int | None = field(default=None, init=False)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def _parts_of(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(self._part()).distinct().collect()}

    def after_batch(self, spark: SparkSession, batch_id: int) -> None:
        """Call once the batch is staged, and before it commits."""
        if self._own is None:
            self._own = batch_id + 1  # an earlier run may have begun this batch; those after it are this run's
        if self.every and (batch_id + 1) % self.every == 0:
            self.clean(spark, batch_id)
            self.compact(spark, batch_id)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Fold the batches since the last compaction into the parts they change."""
        done = compactions(spark, self.store, below=batch_id)
        since = done[-1] if done else -1
        staged = [i for i in batch_ids(spark, f"{self.store}/updates") if since < i <= batch_id]
        updates = read_batches(spark, f"{self.store}/updates", self.schema, staged)
        changed = self._parts_of(updates)
        if not changed:
            return
        versions = part_versions(spark, self.store, since) if done else {}
        base = _read_parts(spark, self.store, self.schema, {p: v for p, v in versions.items() if p in changed})
        if not done and self.base is not None:
            base = self.base
            changed |= self._parts_of(base)
        (self.fold(updates, base).select(*self.schema.fieldNames(), self._part().alias("part"), F.lit(batch_id).alias("version"))
         .repartition("part").write.partitionBy("part", "version").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(f"{self.store}/base"))
        versions |= dict.fromkeys(changed, batch_id)
        write_batch(spark.createDataFrame(sorted(versions.items()), PART_VERSIONS), f"{self.store}/parts", batch_id)

    def clean(self, spark: SparkSession, batch_id: int) -> None:
        """Remove batches and versions of parts that were replaced before the last compaction but one.

        All batches before ``batch_id`` have committed, so no retry reads them.  The last compaction but one stays
        for readers that began with it.  Only folders of this run are removed.
        """
        done = compactions(spark, self.store, below=batch_id)
        if len(done) < 2:
            return
        kept = part_versions(spark, self.store, done[-2]).items() | part_versions(spark, self.store, done[-1]).items()
        old = [i for i in done[:-2] if i >= self._own]
        replaced = {item for i in old for item in part_versions(spark, self.store, i).items()} - kept
        remove_folders(spark, [
            *[part_folder(self.store, part, version) for part, version in replaced if version >= self._own],
            *[batch_folder(f"{self.store}/updates", i) for i in batch_ids(spark, f"{self.store}/updates")
              if self._own <= i <= done[-2]],
            *[batch_folder(f"{self.store}/parts", i) for i in old]])
