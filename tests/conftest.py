import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from stratum.session import build_session

    session = build_session("local[4]", 8, "stratum-tests")
    yield session
    session.stop()
