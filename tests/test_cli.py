"""The command line lists jobs and runs one."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_lists_and_runs_a_job():
    env = dict(os.environ, PYTHONPATH=ROOT)
    listed = subprocess.run([sys.executable, "-m", "kirana", "list"], capture_output=True, text=True,
                            env=env, cwd=ROOT, timeout=120, check=True).stdout.split()
    assert "sales_summary" in listed and "basket_size_trend" in listed
    shown = subprocess.run([sys.executable, "-m", "kirana", "--master", "local[2]", "run", "kpi_panel",
                            "--source", data_dir("sf0.001")], capture_output=True, text=True,
                           env=env, cwd=ROOT, timeout=300, check=True).stdout
    assert "current" in shown and "prior" in shown
