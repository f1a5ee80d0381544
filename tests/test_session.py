"""The package reaches workers that don't have it installed."""

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
import numpy as np
from tillcast.operators.kmeans import assign_labels
from tillcast.session import build_session

spark = build_session("local[2]", shuffle_partitions=2)
points = spark.createDataFrame([(1, [0.0]), (2, [5.0])], "store_id bigint, z array<double>")
print("labels", [r.raw_cluster for r in assign_labels(points, {2: np.array([[0.0], [5.0]])}).orderBy("store_id").collect()])
"""


def test_job_runs_from_another_folder_without_installation(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", JOB, str(Path(__file__).parents[1])], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=200)
    assert "labels [0, 1]" in run.stdout, run.stderr[-2000:]
