"""Runner for streaming queries that write their micro-batches to a store."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.sources.store import Store


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the `foreachBatch` callback that writes it to a store.

    After a failure, Spark replays the unfinished micro-batch with the same epoch ID, so `apply` must be
    idempotent. Progress is checkpointed in the store under `name`, and a restarted job resumes from there.
    """

    name: str
    store: Store
    stream: DataFrame
    apply: Callable[[DataFrame, int], object]
    output_mode: str = "append"

    def start(self, interval: timedelta | None = None) -> StreamingQuery:
        """Start the query with the given trigger interval. If omitted, process all available input and stop."""
        trigger = (
            {"processingTime": f"{interval.total_seconds()} seconds"}
            if interval
            else {"availableNow": True}
        )
        return (
            self.stream.writeStream.foreachBatch(self.apply)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_streams/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> StreamingQuery:
        """Process all available input and return the terminated query. Raises if a micro-batch fails."""
        query = self.start()
        query.awaitTermination()
        return query
