"""Process a stream's available data into an idempotent sink that ignores replayed batches."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from donorlens.sources.incremental import Batch

# State grows with the number of donors, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With fallocate enabled, every partition preallocates 4 MB of disk regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_UNLOAD_ON_COMMIT_SETTINGS = {
    **_STATE_STORE_SETTINGS,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_query_start_lock = Lock()


def _start(
    spark: SparkSession, writer: DataStreamWriter, settings: Mapping[str, str]
) -> StreamingQuery:
    """Start a query with ``settings`` as defaults for unset config keys, then restore the session config."""
    with _query_start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def process_available_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    sink: Callable[[DataFrame, Batch], bool],
    release_state: bool = False,
) -> None:
    """Pass each available micro-batch of new or changed rows to ``sink``, along with its batch number.

    After a restart, the last batch may be replayed. ``sink`` must consume the rows at most once and return
    whether it consumed them.

    Executors keep each partition's state store open off-heap for a while after the query ends. With ``release_state``,
    each task unloads its store on commit and the next batch reloads it, which suits a few large batches.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not sink(batch_df, Batch(query_id.result(), batch_id)):
            # Force evaluation: streaming state only advances if every partition of the batch is computed.
            batch_df.count()

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    settings = _UNLOAD_ON_COMMIT_SETTINGS if release_state else _STATE_STORE_SETTINGS
    query = _start(
        stream.sparkSession,
        writer.foreachBatch(process_batch).trigger(availableNow=True),
        settings,
    )
    try:
        query_id.set_result(query.id)
        query.awaitTermination()
    finally:
        query.stop()


def first_arrivals(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate a micro-batch and drop the rows that are already in ``existing_df``.

    Duplicates are combined before the shuffle, so they cannot skew a single task. Existing rows are first narrowed
    to those also in the batch, which lets Spark match a small batch against them without shuffling them.
    """
    distinct_df = batch_df.distinct()
    return distinct_df.subtract(
        existing_df.select(batch_df.columns).intersect(distinct_df)
    )
