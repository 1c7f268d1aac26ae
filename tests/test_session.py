"""Work folders live under the session's checkpoint folder and are never reused."""

from __future__ import annotations

import os

from ferry.session import list_subdirs, new_work_dir, path_exists, shared_root


def test_work_folders_are_fresh_and_under_the_shared_root(spark, scratch):
    root = shared_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not path_exists(spark, a)
    os.makedirs(f"{scratch}/x/y")
    os.makedirs(f"{scratch}/x/z")
    open(f"{scratch}/x/file", "w").write("")
    assert list_subdirs(spark, f"{scratch}/x") == ["y", "z"]
    assert list_subdirs(spark, f"{scratch}/missing") == []
