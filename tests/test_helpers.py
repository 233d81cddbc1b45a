"""Helpers: record publishing into a given number of files, the checkpoint folder and
the command line."""

from __future__ import annotations

import os

from signalyard.session import checkpoint_root, fresh_dir
from signalyard.sources.topics import publish_records


def test_records_split_into_requested_files(spark, small):
    out = f"{fresh_dir(spark, 'split-test')}/readings"
    readings = spark.read.parquet(f"{small}/turnstile_readings.parquet")
    publish_records(readings, out, ["topic", "partition", "offset"], num_files=10)
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(files) == 10
    sizes = [spark.read.parquet(f"{out}/{f}").count() for f in files]
    assert sum(sizes) == readings.count()
    assert max(sizes) <= 2 * min(sizes)


def test_fresh_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = fresh_dir(spark, "a"), fresh_dir(spark, "a")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_command_line_runs_a_job(small, tmp_path):
    import subprocess
    import sys

    import pyarrow.parquet as pq

    out = tmp_path / "board"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "signalyard", "status_board", small, str(out),
                           "--master", "local[2]"], cwd=root, capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(str(out))
    assert table.num_rows > 0 and "train_a" in table.column_names
    again = subprocess.run([sys.executable, "-m", "signalyard", "status_board", small, str(out),
                            "--master", "local[2]"], cwd=root, capture_output=True, timeout=600)
    assert again.returncode != 0
