"""The command line lists every job."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_lists_jobs():
    out = subprocess.run(
        [sys.executable, "-m", "gapscope", "--list"], cwd=ROOT, capture_output=True, text=True, timeout=120, check=True
    ).stdout
    names = {line.split()[0] for line in out.splitlines() if line.strip()}
    assert {"market_gap", "stage_licence_feed", "all_selection_kpis", "streaming_staging", "business_directory"} <= names
    assert len(names) >= 60
