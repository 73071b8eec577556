"""The grouped pandas step must run where executors cannot import the library."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from tractlens.operators.ols import ols_fit
from tractlens.session import build_session
spark = build_session("local[2]", extra={{"spark.ui.showConsoleProgress": "false"}})
df = spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])],
                           "x double, y double")
rows = ols_fit(df, "y", ["x"], ["Intercept", "x"]).orderBy("position").collect()
print("SLOPE", round(rows[1]["coefficient"], 9))
"""


def test_ols_runs_from_outside_the_repository():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=repo)], cwd=tempfile.gettempdir(),
                         env=env, capture_output=True, text=True, timeout=600)
    assert "SLOPE 0.6" in out.stdout, out.stderr[-2000:]
