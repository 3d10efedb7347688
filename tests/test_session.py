"""Session helpers: the shared work folder and per-run folders."""

from __future__ import annotations

import os

from tumblecash.session import checkpoint_root, new_run_dir


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a = new_run_dir(spark, "job")
    b = new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
    assert os.path.isdir(a) and os.path.isdir(b)


def test_shuffle_partitions_for():
    from tumblecash.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 << 40) == 409600
    assert shuffle_partitions_for(1 << 30, partition_bytes=128 << 20) == 8
