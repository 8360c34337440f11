"""Jobs that write on an installation whose configuration names no shared folder."""

import os
import subprocess
import sys

from tests.compare import data_dir

JOB = """
import sys
from stratum.plans import gold
from stratum.session import build_session, shared_root
spark = build_session("local[2]", 2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert shared_root(spark) == shared_root(spark)
print("rows", gold.silver_to_gold(spark, sys.argv[1]).count())
"""


def test_gold_is_written_without_a_checkpoint_setting(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": f"{root}:{os.environ.get('PYTHONPATH', '')}"}
    run = subprocess.run([sys.executable, "-c", JOB, data_dir("sf0.001")], env=env, cwd=tmp_path, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-2000:]
    assert int(run.stdout.split("rows ")[1]) > 0
