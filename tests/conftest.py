import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from sellerlens.session import build_session

    s = build_session(
        "local[4]",
        "sellerlens-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
        s.sparkContext.setCheckpointDir(checkpoints)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return Path(root)


@pytest.fixture(scope="session")
def sf001(data_root):
    return str(data_root / "sf0.01")
