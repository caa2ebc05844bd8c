"""Session helpers: sized settings and the shared work folder."""

from __future__ import annotations

import os

from tidepool.session import checkpoint_root, new_work_dir, scale_conf


def test_scale_conf_sizes_partitions():
    small = scale_conf(10 * 2 ** 20, 8)
    big = scale_conf(100 * 2 ** 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 102400
    assert int(big["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]) == 4 * 256 * 2 ** 20


def test_work_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and os.path.isdir(a)
