"""Test the garbage collection overhead that training tasks add to a Python worker after each task."""

import subprocess
import sys
from pathlib import Path

SINGLE_TASK_SCRIPT = """
import gc, sys
import numpy as np
from riskframe.learning.binned import Grids, TreeEnsemble, _Part

grids = Grids([np.arange(1)])
part = _Part(0, np.zeros((1, 4), np.uint8), *np.ones((3, 4))).advanced(TreeEnsemble(["x"]), grids)
before = len(gc.get_objects())
list(part.sum_nodes({0: [()]}, grids, 1.0, seed=1))
assert len(gc.get_objects()) < before / 10 and gc.isenabled()
assert "pyspark.ml" not in sys.modules
"""


def test_worker_excludes_loaded_modules_from_gc_and_does_not_import_mllib():
    subprocess.run(
        [sys.executable, "-c", SINGLE_TASK_SCRIPT],
        cwd=Path(__file__).parents[1],
        check=True,
    )
