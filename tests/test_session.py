"""Scratch paths live under the session's checkpoint folder."""

from __future__ import annotations

from tripkit.session import checkpoint_dir, scratch_path


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    a, b = scratch_path(spark, "stage"), scratch_path(spark, "stage")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/stage-") and b.startswith(root.rstrip("/") + "/stage-")
    assert checkpoint_dir(spark) == root
