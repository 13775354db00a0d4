"""Crash-safe commit protocol that updates a data folder without losing or duplicating rows.

Spark's overwrite mode deletes a table before computing its replacement, and its append mode is
not idempotent on retry. Here, replacements are staged and then published by renaming whole
folders. Appends use Spark's append mode with a per-attempt file prefix so they can be rolled
back. A marker file records the pending commit, and readers see the old data, the new data or an
error.

Commit markers and previous versions of folder `<name>` are stored next to it, in `_history/<name>`.
"""

import itertools
import json
import uuid
from collections.abc import Callable, Collection
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from playtally.sources.paths import StoragePath

KEEP_VERSIONS = 2

# File name prefix shared by all data files written by this process.
_PROCESS_FILE_PREFIX = f"part-{uuid.uuid4().hex[:16]}"
_BASENAME_OPTION = "mapreduce.output.basename"
_attempt_counter = itertools.count()

# A writer for the new data, and the subfolders to overwrite even if it has no rows for them.
# If the subfolders are None, the whole folder is overwritten.
Replacement = tuple[DataFrameWriter, Collection[str] | None]


class IncompleteCommitError(RuntimeError):
    """Raised when a replacement is in progress, or was interrupted and its writer must be rerun."""


def list_data_files(folder: StoragePath) -> list[str]:
    """List the names of the files and partition folders in `folder` that Spark would read."""
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def count_writes(folder: StoragePath) -> int:
    """Count the distinct writes that produced the files in `folder`."""
    return len({tuple(name.split("-")[:3]) for name in list_data_files(folder)})


def _is_written_by_this_process(folder: StoragePath) -> bool:
    """Return whether `folder` is non-empty and this process wrote everything in it."""
    names = folder.names() if folder.is_folder() else []
    return bool(names) and all(
        name.startswith(_PROCESS_FILE_PREFIX)
        or name in ("_SUCCESS", "_COMPLETE")
        or _is_written_by_this_process(folder / name)
        for name in names
    )


class DataFolder:
    """A data folder with crash-safe commits. Supports only one writer at a time.

    Retains the latest `keep_versions` versions that this process both wrote and replaced, or all
    of them if `keep_versions` is None. Pre-existing files are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = KEEP_VERSIONS
    ) -> None:
        self.path = StoragePath(spark, path)
        self.keep_versions = keep_versions
        parent, _, name = self.path.uri.rpartition("/")
        self.history = StoragePath(spark, f"{parent}/_history/{name}", self.path)
        self._note = self.history / "pending"

    def names(self) -> list[str]:
        """List the data files and partition folders, raising if a replacement is pending."""
        names = list_data_files(self.path)
        self._unfinished_append()
        return names

    def read(
        self, reader: DataFrameReader, subfolders: Collection[str] = ("",)
    ) -> DataFrame:
        """Read the folder or the given subfolders, excluding rows from uncommitted appends."""
        pending_attempt = self._unfinished_append()
        df = reader.load(
            [str(self.path / name) for name in subfolders], ignoreMissingFiles=False
        )
        for attempt_id in {pending_attempt, self._unfinished_append()} - {None}:
            df = df.filter(~col("_metadata.file_name").startswith(attempt_id))
        return df

    def append(self, writer: DataFrameWriter, change_id: str | None = None) -> None:
        """Append data files, skipping the write if `change_id` has already been committed."""
        if commit := self._begin(change_id):
            self._note.write_text(json.dumps(commit))
            writer.option(_BASENAME_OPTION, commit["attempt"]).save(
                str(self.path), mode="append"
            )
            self._note.move_to(self.history / "applied" / commit["name"])

    def replace(
        self, prepare: Callable[[], Replacement], change_id: str | None = None
    ) -> None:
        """Commit a replacement once per `change_id`. The new data may derive from this folder."""
        if not (commit := self._begin(change_id)):
            return
        writer, subfolders = prepare()
        staging_dir = self.history / "staged" / commit["attempt"]
        try:
            writer.option(_BASENAME_OPTION, commit["attempt"]).save(str(staging_dir))
        except Exception:
            staging_dir.discard()
            raise
        is_full_overwrite = subfolders is None or not self.path.exists()
        swaps = (
            [""]
            if is_full_overwrite
            else sorted({*subfolders, *list_data_files(staging_dir)})
        )
        self._note.write_text(json.dumps({**commit, "swaps": swaps}))
        self.recover()
        staging_dir.discard()
        self._expire()

    def recover(self) -> None:
        """Roll back an uncommitted append, or roll forward a pending replacement."""
        if not self._note.exists():
            return
        commit = json.loads(self._note.read_text())
        attempt_id = commit["attempt"]
        staging_dir, backup_dir = (
            self.history / subdir / attempt_id for subdir in ("staged", "replaced")
        )
        if "swaps" not in commit:
            for key in self.path.matching(
                f"{{_temporary,{attempt_id}-*,*/{attempt_id}-*}}"
            ):
                (self.path / key).move_to(staging_dir / key)
            self._note.move_to(staging_dir / "_TAKEN_BACK")
            return
        # Mark the backup complete before publishing, so a retry cannot mistake new folders for old.
        if not (backup_dir / "_COMPLETE").exists():
            for name in commit["swaps"]:
                if (self.path / name).exists():
                    (self.path / name).move_to(backup_dir / (name or "table"))
            (backup_dir / "_COMPLETE").touch()
        for name in commit["swaps"]:
            if (staging_dir / name).exists():
                (staging_dir / name).move_to(self.path / name)
        self._note.move_to(self.history / "applied" / commit["name"])

    def _begin(self, change_id: str | None) -> dict | None:
        self.recover()
        attempt_id = f"{_PROCESS_FILE_PREFIX}-{next(_attempt_counter):09d}"
        commit_name = (
            attempt_id if change_id is None else f"id-{quote(change_id, safe='')}"
        )
        is_applied = (self.history / "applied" / commit_name).exists()
        return None if is_applied else {"name": commit_name, "attempt": attempt_id}

    def _unfinished_append(self) -> str | None:
        commit = json.loads(self._note.read_text()) if self._note.exists() else {}
        if "swaps" in commit:
            raise IncompleteCommitError(
                f"{self.path} is half replaced; its writer has to finish"
            )
        return commit.get("attempt")

    def _expire(self) -> None:
        if self.keep_versions is not None:
            backup_root = self.history / "replaced"
            versions = [
                name
                for name in backup_root.names()
                if name.startswith(_PROCESS_FILE_PREFIX)
            ]
            for name in versions[::-1][self.keep_versions :]:
                if _is_written_by_this_process(backup_root / name):
                    (backup_root / name).discard()
