"""Read query metadata and progress from Structured Streaming checkpoints."""

import json
from datetime import datetime, timedelta

from saleslake.functions.times import EPOCH
from saleslake.sources.locations import Location


class Checkpoint(Location):
    """The directory in which a streaming query stores its progress and state."""

    def stream_id(self) -> str | None:
        """Return the query id, which is stable across restarts, or None if the query has never started."""
        return json.loads((self / "metadata").read_text() or "{}").get("id")

    def has_begun(self) -> bool:
        """Return whether the offset log contains any batch."""
        return bool(self.glob("offsets/[0-9]*"))

    def watermark(self) -> datetime:
        """Return the last committed batch's watermark. Windows ending by then are written and never emitted again."""
        committed_batch_ids = [int(name) for name in (self / "commits").glob("[0-9]*")]
        if not committed_batch_ids:
            return EPOCH
        _, metadata_json, *_ = (
            (self / f"offsets/{max(committed_batch_ids)}").read_text().splitlines()
        )
        return EPOCH + timedelta(
            milliseconds=json.loads(metadata_json)["batchWatermarkMs"]
        )
