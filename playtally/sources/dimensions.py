"""Song and user dimension tables for long-running jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playtally.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dimensions:
    """Dimension tables that are re-read for each run or batch, as they may have been reloaded."""

    songs: Table
    users: Table

    def are_ready(self) -> bool:
        """Return whether both tables have rows, a precondition for consuming any plays."""
        for name, table in (("songs", self.songs), ("users", self.users)):
            if table.is_empty():
                logger.warning("not starting: %s has no rows", name)
                return False
        return True

    def snapshot(self) -> tuple[DataFrame, DataFrame]:
        """Snapshot songs and users. Raise if either is empty, as a join would drop every play."""
        songs = self.songs.snapshot()
        users = self.users.snapshot()
        if songs.isEmpty() or users.isEmpty():
            raise RuntimeError(
                "songs or users became empty; load them and start the job again"
            )
        return songs, users
