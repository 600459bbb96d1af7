"""CLI tests, including a run in which the Spark workers cannot import the package."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import txn_risk
from txn_risk.llm.__main__ import main


def test_sketches_are_merged_per_source(spark, data_dir, tmp_path):
    main(
        ["source-sketches", "--data", data_dir, "--output", f"{tmp_path}/sketches"],
        spark,
    )
    rows = pq.read_table(tmp_path / "sketches").to_pylist()
    assert {row["source"] for row in rows} == set(
        pq.read_table(f"{data_dir}/documents.parquet")["source"].to_pylist()
    )
    assert all(row["distinct_shingles"] > len(row["sketch"]) == 128 for row in rows)


def test_runs_without_package_installed_on_workers(data_root, tmp_path):
    project_root = str(Path(txn_risk.__file__).parents[1])
    script = f"import sys; sys.path.insert(0, {project_root!r}); from txn_risk.llm.__main__ import main; main()"
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    args = [
        "packed-pieces",
        "--data",
        (data_root / "sf0.001").resolve(),
        "--output",
        tmp_path / "pieces",
    ]
    subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=600,
    )
    assert len(pq.read_table(tmp_path / "pieces")) > 0
