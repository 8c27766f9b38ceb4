"""Helpers for running streaming queries against a warehouse.

No query uses a watermark: webhook events and file notifications can be weeks late and must still be processed.
State is therefore retained indefinitely, on disk in RocksDB or in warehouse tables. On restart Spark replays the
unfinished micro-batch, so every handler is either idempotent or tags its writes with the batch id.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pacehouse import settings
from pacehouse.scratch import materialize, scratch_scope
from pacehouse.sources.tables import KeyedTable, WriteTag
from pacehouse.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, WriteTag], object]

# Applied to each query unless already set on the session.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = Lock()


def run(warehouse: Warehouse, query_name: str, writer: DataStreamWriter) -> None:
    """Start or resume a query, and block until all available data is processed or, if polling, until it is stopped."""
    spark = warehouse.spark
    poll_seconds = settings.POLL_SECONDS.get(spark)
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = writer.queryName(query_name).option(
        "checkpointLocation", warehouse.path(f"checkpoints/{query_name}")
    )

    with _use_state_store_defaults(spark):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    warehouse: Warehouse,
    query_name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Run the query, passing each micro-batch and its tag to ``handler``. Rows blocked since startup are excluded."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(warehouse.without_barred(batch_df), WriteTag(query_name, batch_id))

    run(
        warehouse,
        query_name,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
    )


def for_each_input_batch(
    warehouse: Warehouse,
    query_name: str,
    table_name: str,
    handler: BatchHandler,
    order_matters: bool = False,
) -> None:
    """Pass an input table's new rows to ``handler``, whether they come from source files or another job's appends."""
    table = warehouse.table(table_name)

    def process_input_batch(batch_df: DataFrame, tag: WriteTag) -> None:
        input_df = batch_df.where("commit_version IS NULL").drop("commit_version")
        versions = {
            row[0] for row in batch_df.select("commit_version").dropna().collect()
        }
        if versions:
            commits = [
                commit
                for commit in table.live_commits(min(versions) - 1)
                if commit.version in versions
            ]
            input_df = table.read_commits(commits).unionByName(input_df)
        handler(input_df, tag)

    for_each_batch(
        warehouse,
        query_name,
        warehouse.arrivals(table_name, order_matters),
        process_input_batch,
    )


def for_each_deduplicated_batch(
    warehouse: Warehouse,
    query_name: str,
    stream_df: DataFrame,
    key_col: str,
    handler: BatchHandler,
) -> None:
    """Like ``for_each_batch``, but deduplicate rows on ``key_col`` within and across batches.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines them map-side.
    A row is new if all its deliveries have the same batch timestamp, which Spark preserves when replaying a batch.
    """
    value_aggs = [
        F.first(column).alias(column)
        for column in stream_df.columns
        if column != key_col
    ]
    deduplicated_df = (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(key_col)
        .agg(*value_aggs, F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
    )

    def process_new_rows(batch_df: DataFrame, tag: WriteTag) -> None:
        # A stateful batch must be computed exactly once, and its own session has adaptive query execution disabled.
        handler(
            materialize(batch_df.where("_is_new").drop("_is_new"), warehouse.spark), tag
        )

    for_each_batch(warehouse, query_name, deduplicated_df, process_new_rows, "update")


def upsert_streaming_aggregate(
    warehouse: Warehouse, table_name: str, aggregated_df: DataFrame
) -> KeyedTable:
    """Upsert the changed rows of a streaming aggregation into ``table_name``, and return that table."""
    table = warehouse.keyed_table(table_name)
    for_each_batch(
        warehouse,
        table_name,
        aggregated_df,
        lambda updates_df, _: table.upsert(updates_df),
        "update",
    )
    return table


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults to the session.

    A query copies the session configuration when it starts, so the session can be restored right away.
    """
    defaults = dict(_STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition gets a state store, and the default of 200 is excessive on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
