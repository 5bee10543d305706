"""End-to-end streaming pipeline from the topic through Bronze to Silver."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from saleslake.operators.silver import DEFAULT_WINDOW_CONFIG, WindowRules
from saleslake.schemas import BRONZE_SCHEMA, BRONZE_PARTITION_COLUMN, SILVER_SCHEMA
from saleslake.sources.tables import MutableTable
from saleslake.sources.topics import Topic
from saleslake.streaming.ingest import start_bronze
from saleslake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    Trigger,
    run,
)
from saleslake.streaming.windows import start_silver


@dataclass(frozen=True)
class StreamingPipeline:
    """Creates any missing tables and runs each stream with its own checkpoint under ``checkpoints``.

    With ``from_end``, the first run skips messages already in the topic.
    """

    topic: Topic
    bronze: MutableTable
    silver: MutableTable
    checkpoints: str
    rules: WindowRules = DEFAULT_WINDOW_CONFIG
    from_end: bool = False

    @property
    def silver_checkpoint(self) -> str:
        """The checkpoint path for the Silver stream's offsets and open window state."""
        return f"{self.checkpoints}/silver"

    def catch_up(self) -> None:
        """Ingest all available messages into Bronze, update Silver, then stop."""
        run(self._start_bronze(AVAILABLE_NOW_TRIGGER))
        run(self._start_silver(AVAILABLE_NOW_TRIGGER))

    @contextmanager
    def running(
        self, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> Iterator[list[StreamingQuery]]:
        """Start the Bronze and Silver queries, yield them in that order, and stop them on exit."""
        with ExitStack() as stack:
            queries = []
            for start_query in (self._start_bronze, self._start_silver):
                queries.append(start_query(trigger))
                stack.callback(queries[-1].stop)
            yield queries

    def _start_bronze(self, trigger: Trigger) -> StreamingQuery:
        self.bronze.ensure(BRONZE_SCHEMA, BRONZE_PARTITION_COLUMN)
        self.silver.ensure(SILVER_SCHEMA)
        return start_bronze(
            self.topic,
            self.bronze,
            f"{self.checkpoints}/bronze",
            trigger,
            from_end=self.from_end,
        )

    def _start_silver(self, trigger: Trigger) -> StreamingQuery:
        return start_silver(
            self.bronze, self.silver, self.silver_checkpoint, trigger, self.rules
        )
