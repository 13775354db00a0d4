"""Tests for the file ingestion jobs. The malformed records are synthetic."""

import gzip
import itertools
import os
import time
from dataclasses import replace

import pytest

from playtally.plans import files
from tests.support import assert_rows, table, visible_files, write_files

HEADER = "user_id,track_id,listen_time\n"


def plays(count):
    return HEADER + "1,tA,2025-03-03 10:00:00\n" * count


def archived(tmp_path):
    """Return the run number and object key of each archived file."""
    paths = (key.split("/", 1) for key in visible_files(tmp_path / "archive"))
    return [(int(run_dir.split("-")[0]), key) for run_dir, key in paths]


def test_lands_each_file_version_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"

    def land(source):
        return files.land_files(spark, str(tmp_path / source), str(landing_dir))

    initial_files = {
        "a.csv": plays(1) + "bad,,,\n",
        "a (resent).csv": plays(1),
        "sub/b.csv": plays(9),
    }
    write_files(tmp_path / "east", initial_files)
    write_files(
        tmp_path / "west", {"a.csv": initial_files["a.csv"], "_b.csv": plays(3)}
    )
    assert_rows(
        land("east"), [("a.csv", "copied", None), ("a (resent).csv", "copied", None)]
    )
    land("west")
    write_files(tmp_path / "east", {"a.csv": plays(2)})
    assert_rows(
        land("east"), [("a.csv", "copied", None), ("a (resent).csv", "skipped", None)]
    )
    landed_bodies = [
        (landing_dir / key).read_text() for key in visible_files(landing_dir)
    ]
    assert sorted(landed_bodies) == sorted(
        [initial_files["a.csv"], initial_files["a.csv"], *map(plays, (1, 2, 3))]
    )


def test_landing_reports_failed_file_and_continues(spark, tmp_path, monkeypatch):
    source_dir = write_files(tmp_path / "source", {"a.csv": plays(1)})
    listing_df = table(spark, "object_key string", [("a.csv",), ("vanished.csv",)])
    monkeypatch.setattr(files, "list_files", lambda *args, **kwargs: listing_df)
    report_df = files.land_files(spark, source_dir, str(tmp_path / "landing"))
    assert_rows(
        report_df.drop("error"), [("a.csv", "copied"), ("vanished.csv", "failed")]
    )
    assert len(visible_files(tmp_path / "landing")) == 1
