"""The command line runs a job over a table folder and writes its result."""

from __future__ import annotations

import os

import pytest

from tumblecash.__main__ import main


def test_runs_a_job(spark, odd, scratch):
    out = os.path.join(scratch, "out")
    assert main(["window_ordered_total", odd, out, "--window-seconds", "60"]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["window_start", "window_end", "accountNumber", "amountToWithDraw", "row_count"]
    assert written.count() > 0


def test_rejects_window_for_fixed_jobs(odd, scratch):
    with pytest.raises(SystemExit):
        main(["daily_withdrawal_backfill", odd, os.path.join(scratch, "out"), "--window-seconds", "60"])
