"""Test memory reuse by counting page faults while a fresh process boosts on synthetic data."""

import subprocess
import sys
from pathlib import Path

PAGE_FAULT_SCRIPT = """
from resource import RUSAGE_SELF, getrusage

from riskframe.models.boosting.classifier import Boosted, PassesInTask, Problem
from tests.binned_rows import made_up_block

binning, block = made_up_block(60_000, ())
for _ in range(4):
    before = getrusage(RUSAGE_SELF).ru_minflt
    Boosted(n_estimators=3)._boost(PassesInTask([block]), Problem(binning, 3, 60_000))
    print(getrusage(RUSAGE_SELF).ru_minflt - before)
"""


def test_later_passes_reuse_allocated_memory():
    command = [sys.executable, "-c", PAGE_FAULT_SCRIPT]
    repo_root = Path(__file__).parents[1]
    assert min(map(int, subprocess.check_output(command, cwd=repo_root).split())) < 300
