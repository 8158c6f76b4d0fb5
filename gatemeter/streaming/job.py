"""A streaming query paired with the output table it maintains."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gatemeter.scaling.reuse import cached
from gatemeter.scaling.sizing import SHUFFLE_PARTITIONS_SETTING, get_shuffle_partitions
from gatemeter.session import changed_settings


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that passes each micro-batch of ``rows`` and its batch ID to ``save``.

    ``read`` returns the saved output. Checkpoints and state are stored under ``folder``. Spark
    replays an uncommitted batch after a restart, so ``save`` must be idempotent.
    With ``drop_copies``, each batch is deduplicated before it is saved.

    Spark writes one state file per shuffle partition per batch. ``state_partitions`` lowers the
    partition count for jobs whose state stays small regardless of input size.
    """

    rows: DataFrame
    output_mode: str
    folder: str
    save: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    drop_copies: bool = False
    state_partitions: int | None = None

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval``."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all data that arrived since the last run, stop, and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger: Any) -> StreamingQuery:
        spark = self.rows.sparkSession
        num_partitions = self.state_partitions or get_shuffle_partitions(spark)
        with changed_settings(spark, {SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}):
            return (
                self.rows.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/progress")
                .foreachBatch(self._save_batch)
                .trigger(**trigger)
                .start()
            )

    def _save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct() if self.drop_copies else batch_df) as cached_df:
            self.save(cached_df, batch_id)
