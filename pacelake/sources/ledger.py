"""Track the input files seen by each sync, so the next sync can detect changes without opening them.

A file is considered changed if its size or modification time differs. Changes are persisted before a sync processes
them and remain pending until it completes. An interrupted sync therefore misses nothing, even if a file is reverted
or deleted before the retry.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.rules import first_matching_label
from pacelake.sources.folders import Folder
from pacelake.sources.tables import KeyedTable

CHANGES = ("new", "changed", "removed", "unchanged")

_FILE_STATE_TYPE = "struct<size bigint, modified_ns bigint>"
_LEDGER_SCHEMA = f"path string, kind string, sync_no bigint, before {_FILE_STATE_TYPE}, now {_FILE_STATE_TYPE}"


@dataclass(frozen=True)
class LedgerSync:
    """State of one ledger sync. `number` starts at 1 and is reused when an interrupted sync resumes (`is_resumed`).

    `files` contains every `path` ever listed, with its `kind`, its `change` since the last completed sync, and its
    current size and modification time in `now` (null if deleted). `pending` contains the files to process, and
    `notes` is the metadata saved by the previous sync.
    """

    number: int
    is_resumed: bool
    notes: dict | None
    files: DataFrame
    pending: DataFrame
    marks: Folder

    def finish(self, **notes: object) -> None:
        """Write the completion marker, recording that all pending files have been processed."""
        self.marks.publish(f"{self.number}.done", json.dumps(notes))


def begin_sync(folder: Folder, listing_df: DataFrame) -> LedgerSync:
    """Start or resume a sync by diffing a file listing (`path`, `kind`, `size`, `modified_ns`) against the ledger in `folder`."""
    ledger = KeyedTable(folder / "files", ["path"], _LEDGER_SCHEMA)
    marker_folder = folder / "syncs"
    sync_no = marker_folder.last_number(".done") + 1
    notes = (
        json.loads(marker_folder.read(f"{sync_no - 1}.done")) if sync_no > 1 else None
    )
    is_resumed = marker_folder.has(f"{sync_no}.begun")
    if not is_resumed:
        marker_folder.publish(f"{sync_no}.begun", "")

    current_df = listing_df.select(
        "path",
        F.col("kind").alias("found_kind"),
        F.struct("size", "modified_ns").alias("found"),
    )
    diff_df = current_df.join(ledger.read(), "path", "full").where("NOT found <=> now")
    changes_df = diff_df.selectExpr(
        "path",
        "nvl(found_kind, kind) AS kind",
        f"{sync_no}L AS sync_no",
        f"if(sync_no = {sync_no}, before, now) AS before",
        "found AS now",
    )
    upserted_df = ledger.upsert(changes_df)
    ledger.compact()

    is_pending = F.col("sync_no") == sync_no
    before = F.col("before")
    now = F.col("now")
    rules = {
        "unchanged": ~is_pending | before.eqNullSafe(now),
        "new": before.isNull(),
        "changed": now.isNotNull(),
    }
    change_type = F.when(
        now.isNotNull() | (is_pending & before.isNotNull()),
        first_matching_label(rules, "removed"),
    )
    pending_df = ledger.read().where(is_pending) if is_resumed else upserted_df
    files_df, pending_df = (
        df.withColumn("change", change_type) for df in (ledger.read(), pending_df)
    )
    return LedgerSync(sync_no, is_resumed, notes, files_df, pending_df, marker_folder)
