"""Check that task functions run on executors that have NumPy, pandas and PyArrow, but not this package."""

import os
import subprocess
import sys
from pathlib import Path

import mastwatch
from tests.support import data_dir

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from mastwatch.plans.index import named_queries
from mastwatch.session import build_session

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
for name in sys.argv[3:]:
    assert named_queries()[name](spark, sys.argv[2]).collect(), name
"""
QUERIES_WITH_TASK_FUNCTIONS = [
    "anomaly_experiment",
    "forecast_additive",
    "forecast_lstm",
    "forecast_order_search",
    "hotspot_clusters",
    "kpi_correlation",
]


def test_task_functions_run_without_package_on_executors(tmp_path):
    root = Path(mastwatch.__file__).parent.parent
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(root),
        data_dir("sf0.01"),
        *QUERIES_WITH_TASK_FUNCTIONS,
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr[-2000:]
