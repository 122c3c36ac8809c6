"""Parquet tables updated incrementally in numbered batches.

Each batch writes only its own rows, commits atomically, and is skipped if its ID is already
committed. A stream can therefore replay a micro-batch after a restart without creating duplicates.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from donorlens.sources.filesystem import list_stems_with_suffix, touch
from donorlens.sources.versions import VersionStore, format_version_label

_STREAM_SUFFIX = ".stream"


class Batch(NamedTuple):
    """A batch ID and the ID of the stream that assigned it."""

    stream: str
    number: int


class _BatchRange(NamedTuple):
    """A directory containing batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    folder: str


def _read_directories(
    spark: SparkSession, directories: Iterable[str], schema: StructType
) -> DataFrame:
    paths = list(directories)
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return (
        spark.range(0)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def _get_last_batch_id(store: VersionStore) -> int:
    return int(store.current_label() or -1)


def _resolve_batch_id(store: VersionStore, batch: Batch | None) -> int | None:
    """Return the batch ID to write (by default the next one), or ``None`` for a replay of the last batch.

    The first stream to write to a table is recorded as its owner. Other streams are rejected because their
    batch IDs would restart at 0 and be mistaken for replays.
    """
    last_batch_id = _get_last_batch_id(store)
    if batch is None:
        return last_batch_id + 1
    owner_stream_ids = list_stems_with_suffix(store.spark, store.root, _STREAM_SUFFIX)
    if batch.number < last_batch_id or (
        owner_stream_ids and batch.stream not in owner_stream_ids
    ):
        raise ValueError(
            f"{store.root} is at batch {last_batch_id} of {owner_stream_ids} but got {batch}; was a checkpoint lost?"
        )
    if not owner_stream_ids:
        touch(store.spark, f"{store.root}/{batch.stream}{_STREAM_SUFFIX}")
    return batch.number if batch.number > last_batch_id else None


class AppendTable:
    """An append-only table with tiered compaction.

    Every ``compact_every`` batches are compacted into one directory, along with preceding compacted ranges of equal
    or smaller batch count. The directories to read and the rewrites per row therefore grow only logarithmically.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, compact_every: int = 24
    ) -> None:
        self._batches = VersionStore(spark, root)
        self._merged = VersionStore(spark, f"{root}/merged")
        self._schema = StructType.fromDDL(schema)
        self._compact_every = compact_every

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        """Append rows as the given batch (by default the next one) and return whether the batch was new."""
        batch_id = _resolve_batch_id(self._batches, batch)
        if batch_id is None:
            return False
        self._batches.write(
            df.select(self._schema.names), format_version_label(batch_id)
        )
        compacted, to_compact = self._spans()
        if len(to_compact) >= self._compact_every:
            while (
                compacted
                and compacted[-1].last - compacted[-1].first
                <= batch_id - to_compact[0].first
            ):
                to_compact.insert(0, compacted.pop())
            self._merged.write(
                self._read(to_compact),
                f"{format_version_label(batch_id)}-{format_version_label(to_compact[0].first)}",
            )
        return True

    def read(self) -> DataFrame:
        """Return all committed rows."""
        compacted, uncompacted = self._spans()
        return self._read(compacted + uncompacted)

    def superseded(self) -> list[str]:
        """Return the directories made obsolete by compaction."""
        compacted, uncompacted = self._spans()
        active_paths = [batch_range.folder for batch_range in compacted + uncompacted]
        return self._batches.superseded(active_paths) + self._merged.superseded(
            active_paths
        )

    def _read(self, batch_ranges: list[_BatchRange]) -> DataFrame:
        return _read_directories(
            self._batches.spark,
            [batch_range.folder for batch_range in batch_ranges],
            self._schema,
        )

    def _spans(self) -> tuple[list[_BatchRange], list[_BatchRange]]:
        """Return the compacted ranges not yet superseded and the uncompacted batches that follow them."""
        compacted: list[_BatchRange] = []
        last_id = -1
        for label, path in self._merged.folders().items():
            last_id, first_id = map(int, label.split("-"))
            compacted = [
                *(
                    batch_range
                    for batch_range in compacted
                    if batch_range.last < first_id
                ),
                _BatchRange(first_id, last_id, path),
            ]
        batch_paths = {
            int(label): path for label, path in self._batches.folders().items()
        }
        return compacted, [
            _BatchRange(batch_id, batch_id, path)
            for batch_id, path in batch_paths.items()
            if batch_id > last_id
        ]


class KeyedTable:
    """A merge-on-read table with one row per non-null key, supporting upserts and deletes.

    Reads apply recent change batches to the latest full snapshot. A new snapshot is written every
    ``compact_every`` batches, which bounds both the directories to read and the row versions per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 24,
    ) -> None:
        self._spark = spark
        self._changes = VersionStore(spark, f"{root}/changes")
        self._full_copies = VersionStore(spark, f"{root}/full")
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _batch bigint, _deleted boolean"
        )
        self._columns = self._stored_schema.names[:-2]
        self._key = list(key)
        self._compact_every = compact_every

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 for a new table."""
        return _get_last_batch_id(self._changes)

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, deleted: Column | None = None
    ) -> bool:
        """Upsert rows as the given batch (by default the next one). Keys must be unique within the batch.

        Rows where ``deleted`` is true are tombstones that delete their key. Returns whether the batch was new.
        """
        batch_id = _resolve_batch_id(self._changes, batch)
        if batch_id is None:
            return False
        self._write(self._changes, df, batch_id, deleted)
        if len(self._layers()) > self._compact_every:
            self._write(self._full_copies, self.read(), batch_id)
        return True

    def read(self) -> DataFrame:
        """Return the current state of the table. Later batches do not affect the returned DataFrame."""
        active_paths = self._layers()
        df = _read_directories(self._spark, active_paths[:1], self._stored_schema)
        if len(active_paths) > 1:
            changes_df = self._newest_per_key(active_paths[1:])
            df = df.join(changes_df, self._key, "left_anti").unionByName(changes_df)
        return df.filter(~F.col("_deleted")).select(self._columns)

    def changes_after(self, batch_id: int) -> DataFrame:
        """Return the latest record for each key upserted or deleted after ``batch_id``."""
        return self._newest_per_key(self._folders_after(batch_id)).select(self._columns)

    def superseded(self) -> list[str]:
        """Return directories superseded by the latest snapshot. Deleting them limits ``changes_after`` to later batches."""
        active_paths = self._layers()
        return self._changes.superseded(active_paths) + self._full_copies.superseded(
            active_paths
        )

    def _write(
        self,
        store: VersionStore,
        df: DataFrame,
        batch_id: int,
        deleted: Column | None = None,
    ) -> None:
        metadata_cols = {
            "_batch": F.lit(batch_id).cast("long"),
            "_deleted": F.lit(False) if deleted is None else deleted,
        }
        store.write(
            df.withColumns(metadata_cols).select(self._stored_schema.names),
            format_version_label(batch_id),
        )

    def _folders_after(self, batch_id: int) -> list[str]:
        return [
            path
            for label, path in self._changes.folders().items()
            if int(label) > batch_id
        ]

    def _layers(self) -> list[str]:
        snapshot_label = self._full_copies.current_label()
        if snapshot_label is None:
            return self._folders_after(-1)
        return [
            self._full_copies.folder(snapshot_label),
            *self._folders_after(int(snapshot_label)),
        ]

    def _newest_per_key(self, paths: list[str]) -> DataFrame:
        df = _read_directories(self._spark, paths, self._stored_schema)
        if len(paths) <= 1:
            return df
        latest_value_exprs = [
            F.max_by(name, "_batch").alias(name)
            for name in df.columns
            if name not in self._key
        ]
        return df.groupBy(self._key).agg(*latest_value_exprs)
