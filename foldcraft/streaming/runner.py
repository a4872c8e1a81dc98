"""Stream deduplication, and upsert and append sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from foldcraft.runtime import with_defaults
from foldcraft.sources.keyed_table import KeyedTable
from foldcraft.sources.project import Project

# There is no watermark, so state is never evicted and must be stored on disk rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, regardless of how late duplicates arrive.

    Streaming deduplication shuffles every row, so millions of copies of one row would cause severe skew.
    Exact duplicates within each Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def upsert_aggregates(
    aggregates_df: DataFrame, project: Project, name: str, keys: Sequence[str]
) -> DataFrame:
    """Process all available data, upsert the changed aggregates, and return the output table.

    Later calls with the same project resume from the checkpoint. Each micro-batch ID is used as the table version,
    so replaying a batch after a crash is idempotent.
    """
    table = KeyedTable(project.spark, project.path("live", name), tuple(keys))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # Force evaluation: Spark commits a batch's state only after all its rows have been computed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        aggregates_df.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .trigger(availableNow=True)
    )
    with with_defaults(project.spark, _STATE_STORE_SETTINGS):
        query = writer.option(
            "checkpointLocation", project.path("progress", name)
        ).start()
    query.awaitTermination()
    return (
        table.read()
        if table.latest_version() >= 0
        else project.spark.createDataFrame([], aggregates_df.schema)
    )


def append_exactly_once(rows: DataFrame, project: Project, name: str) -> DataFrame:
    """Append all available rows to the output table, exactly once across restarts, and return the table."""
    path = project.path("live", name)
    writer = rows.writeStream.format("parquet").trigger(availableNow=True)
    writer.option("checkpointLocation", project.path("progress", name)).start(
        path
    ).awaitTermination()
    return project.spark.read.schema(rows.schema).parquet(path)
