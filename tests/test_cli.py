"""The command line runs a job in its own process."""

from __future__ import annotations

import os
import subprocess
import sys


def test_cli_runs_a_job(sf_small, scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run(
        [sys.executable, "-m", "churnlens", "build_order_metrics", sf_small, "--master",
         "local[2]", "--show", "3"],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "order_id" in done.stdout
