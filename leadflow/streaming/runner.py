"""Helpers for running streaming queries and writing their results to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadflow.sinks.tables import StoredTable

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch; None reads all available files.
        interval: Processing-time trigger interval, such as ``"1 minute"``; None processes available data and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def follow(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    config: Pace,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch of new and changed rows to ``on_batch``.

    Offsets and state are stored in ``checkpoint_dir``. The last batch may be replayed after a restart,
    so ``on_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint_dir)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def materialize_aggregate(
    agg_df: DataFrame, key: tuple[str, ...], path: str, config: Pace
) -> DataFrame:
    """Write a streaming aggregate to a table and return its contents; each batch upserts only the changed keys."""
    table = StoredTable(agg_df.sparkSession, path, agg_df.schema, key=key)
    await_queries(
        follow(
            agg_df,
            lambda batch_df, _: table.amend(batch_df),
            f"{path}_progress",
            config,
        )
    )
    return table.read()
