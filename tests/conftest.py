import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from ledgerflow.session import local_session

    s = local_session(cores=4, shuffle_partitions=4, app="ledgerflow-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def rows_of(df):
    """Rows as sorted tuples, for order-free comparison."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
