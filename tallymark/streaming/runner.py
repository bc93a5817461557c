"""Run streaming queries that read files from a directory and commit results to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallymark.runtime.scratch import materialize, scratch_scope
from tallymark.sources.store import Commit, Store
from tallymark.sources.tables import SCHEMAS

# Approximate micro-batch size limit when processing a large backlog.
_MAX_BATCH_BYTES = 256 * 2**30
# Keep state on disk and upload only each batch's changelog. Session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

UpdateFn = Callable[[Commit, DataFrame], object]


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session with ``spark``'s config and state store defaults. ``spark`` is unchanged."""
    session = spark.newSession()
    for key, value in (_STATE_SETTINGS | spark.conf.getAll).items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def read_line_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Read text files moved into ``inbox`` as a stream of ``raw_line`` rows."""
    return _create_stream_reader(spark).text(inbox).toDF("raw_line")


def read_parquet_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Read Parquet files moved into ``inbox`` as a stream with ``table``'s schema."""
    return _create_stream_reader(spark).schema(SCHEMAS[table]).parquet(inbox)


def start_update_stream(
    source: DataFrame, store: Store, update_fn: UpdateFn, every: str | None
) -> StreamingQuery:
    """Start a query that commits ``update_fn``'s writes once per micro-batch of ``source``.

    After a failure, Spark replays the last batch with the same ID, and the store skips it if it
    was already committed. ``every`` is the trigger interval, such as ``"5 minutes"``. If it is
    ``None``, the query processes all available data and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply_once(
            {f"batch {batch_id}": 0}, lambda commit, _: update_fn(commit, batch)
        )

    return _start_query(source.writeStream.foreachBatch(process_batch), store, every)


def start_aggregation_stream(
    totals: DataFrame, store: Store, update_fn: UpdateFn, every: str | None
) -> StreamingQuery:
    """Start an aggregation like :func:`start_update_stream`, passing changed rows to ``update_fn``.

    Spark only updates state when a batch is evaluated. Each batch is materialized exactly once per
    attempt, before the store's idempotency check, so even a skipped batch updates the state.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            changed = materialize(batch)
            store.apply_once(
                {f"batch {batch_id}": 0}, lambda commit, _: update_fn(commit, changed)
            )

    return _start_query(
        totals.writeStream.outputMode("update").foreachBatch(process_batch),
        store,
        every,
    )


def _start_query(
    writer: DataStreamWriter, store: Store, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{store.path}/_stream")
        .start()
    )


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=_MAX_BATCH_BYTES,
        # By default, Spark ignores files more than a week older than the newest one.
        maxFileAge="36500d",
    )
