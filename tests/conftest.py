import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from permsearch.session import build_session

    s = build_session("permsearch-tests", master="local[4]",
                      conf={"spark.sql.shuffle.partitions": "8",
                            "spark.ui.showConsoleProgress": "false",
                            "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


def tables(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request):
    return tables(request.param)
