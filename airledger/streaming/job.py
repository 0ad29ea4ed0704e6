"""Base classes for streaming jobs.

No job sets a watermark: a backfill may arrive a month late and must still replace the records it corrects.
State that grows with history is kept in stored tables rather than in executor memory. Spark's checkpoint
gives at-least-once delivery of each batch, and applying a batch is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.operators.staging import latest_version_order, to_typed_readings
from airledger.scaling.ranking import prune_duplicates_locally
from airledger.schemas import READING_KEY
from airledger.session import create_small_dataframe
from airledger.settings import Settings
from airledger.sources.files import Location
from airledger.sources.scratch import held, step_scope


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under ``root``. Restarting with the same root resumes it.

    ``clock`` is called for each batch to get the current time; by default, time is fixed at ``settings.as_of``.
    """

    output_mode = "append"

    def __init__(
        self,
        root: Location,
        settings: Settings,
        clock: Callable[[], datetime] | None = None,
    ) -> None:
        self.root = root
        self.settings = settings
        self.clock = clock or (lambda: settings.as_of)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, settings: Settings) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def thinned(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch to materialize for ``apply``. Subclasses may drop rows that cannot affect the result."""
        return batch_df

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background with the given trigger, such as ``processingTime="1 minute"``."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.root / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self._take)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data. If there is none, still create the tables and refresh them to the current time."""
        query = self.start(stream_df, availableNow=True)
        query.awaitTermination()
        if not any(
            "addBatch" in progress.durationMs for progress in query.recentProgress
        ):
            empty_df = create_small_dataframe(
                self.root.spark, [], stream_df.schema.toDDL()
            )
            self.apply(self.prepare(empty_df), self.now())

    def now(self) -> Settings:
        return replace(self.settings, as_of=self.clock())

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch is used several times. Materialize it so that it is computed once and Spark knows its size.
        with step_scope(), held(
            self.thinned(batch_df), self.root.spark, "zstd"
        ) as materialized_df:
            self.apply(materialized_df, self.now())


class CityStreamJob(StreamJob):
    """A streaming job over raw readings that requires the city dimension."""

    def __init__(
        self,
        root: Location,
        cities: DataFrame,
        settings: Settings,
        clock: Callable[[], datetime] | None = None,
    ) -> None:
        super().__init__(root, settings, clock)
        self.cities = cities


class FactStreamJob(CityStreamJob):
    """A streaming job that upserts readings into a fact table, keeping the latest version of each city-hour."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_typed_readings(stream_df)

    def thinned(self, batch_df: DataFrame) -> DataFrame:
        return prune_duplicates_locally(
            batch_df, READING_KEY, latest_version_order(batch_df)
        )
