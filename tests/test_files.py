"""Folder listings, copies, CSV round trips and publish-after-success writes."""

from __future__ import annotations

import os

import pytest

from parley.operators.media import sync_plan
from parley.plans import jobs
from parley.plans.storage import publish_table


def make_tree(root: str, files: dict[str, bytes]) -> None:
    for rel, content in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(content)


def test_publish_table_keeps_previous_version(spark, scratch):
    target = os.path.join(scratch, "table.parquet")
    publish_table(spark.range(3), target)
    publish_table(spark.range(5), target)
    assert spark.read.parquet(target).count() == 5
    previous = [n for n in os.listdir(scratch) if n.startswith("table.parquet.previous-")]
    assert len(previous) == 1 and spark.read.parquet(os.path.join(scratch, previous[0])).count() == 3


def test_sync_folders_copies_what_differs(spark, scratch):
    """Empty and hidden files count; files only at the destination stay."""
    source, target = os.path.join(scratch, "local"), os.path.join(scratch, "remote")
    make_tree(scratch, {"local/1/a": b"xxx", "local/1/b": b"xyz", "local/2/.hidden": b"new", "local/2/_x": b"", "local/3/ä b": b"1", "local/3/c.tar.gz": b"not packed"})
    listed = lambda df: sorted((r.folder, r.name, r.size, r.action) for r in df.collect())
    files = [("1", "a", 3), ("1", "b", 3), ("2", ".hidden", 3), ("2", "_x", 0), ("3", "c.tar.gz", 10), ("3", "ä b", 1)]
    assert listed(jobs.sync_folders(spark, source, target)) == [(*f, "copy") for f in files]
    make_tree(scratch, {"remote/1/b": b"other", "remote/1/d": b"stays", "remote/2/_x": b"no"})
    actions = {("1", "b", 3): "replace", ("2", "_x", 0): "replace", ("1", "d", 5): "keep"}
    files = sorted([*files, ("1", "d", 5)])
    assert listed(jobs.sync_folders(spark, source, target)) == [(*f, actions.get(f, "skip")) for f in files]
    assert listed(jobs.sync_folders(spark, source, target)) == [(*f, "keep" if f[1] == "d" else "skip") for f in files]
    with open(os.path.join(target, "1", "b"), "rb") as copied:
        assert copied.read() == b"xyz"
