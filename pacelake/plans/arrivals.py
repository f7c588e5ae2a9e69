"""Change detection for raw tables: uses a file ledger to find the rows added since a job's last completed run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.plans.feeds import Feeds
from pacelake.sources.folders import Folder
from pacelake.sources.ledger import begin_sync

# Changed file paths are pushed into the scans as a filter. Above this limit, fall back to full table reads.
MAX_CHANGED_FILES = 50_000


class RawTableChanges:
    """Tracks rows appended to raw `tables`. If an incremental read is unsafe, the job must read the full table.

    An incremental read is safe if files were only added, the last run completed, and the job's `state` matches the
    one that run recorded. `holds_more` means the job retains rows whose source files were deleted, so rows in a new
    file may already have been ingested.
    """

    def __init__(
        self, feeds: Feeds, ledger: Folder, tables: Sequence[str], state: object = None
    ):
        self._feeds = feeds
        self._sync = begin_sync(ledger, feeds.listing(tables))
        self._until = self._since = feeds.arrived_before or datetime.max
        self._new_files: dict[str, list[str]] = {}
        checkpoint = self._sync.notes
        self.holds_more = bool(checkpoint and checkpoint["holds_more"])
        if checkpoint is None or self._sync.is_resumed or checkpoint["state"] != state:
            return
        self._since = datetime.fromisoformat(checkpoint["until"])
        changes = (
            self._sync.pending.select("kind", "change", "path")
            .limit(MAX_CHANGED_FILES + 1)
            .collect()
        )
        if self._since <= self._until and len(changes) <= MAX_CHANGED_FILES:
            append_only = set(tables) - {
                file.kind for file in changes if file.change != "new"
            }
            self._new_files = {
                name: [file.path for file in changes if file.kind == name]
                for name in append_only
            }

    def is_unchanged(self, table: str) -> bool:
        """Return whether the table is known to have no new rows."""
        return self._new_files.get(table) == [] and self._since == self._until

    def added(self, table: str) -> DataFrame | None:
        """Return rows from new files plus rows deferred by the last run's cutoff, or None if a full read is needed."""
        if table not in self._new_files or (
            self.holds_more and not self.is_unchanged(table)
        ):
            return None
        is_new_file = F.col("_metadata.file_path").isin(self._new_files[table])
        new_rows = self._feeds.delivered(table, is_new_file)
        if self._since == self._until:
            return new_rows
        return new_rows.unionByName(
            self._feeds.delivered(table, ~is_new_file, arrived_from=self._since)
        )

    def finish(self, state: object = None) -> None:
        """Mark the sync as complete and checkpoint the job's `state`, the cutoff and the `holds_more` flag."""
        self._sync.finish(
            state=state, until=self._until.isoformat(), holds_more=self.holds_more
        )
