import os

import pytest


@pytest.fixture(scope="session")
def large_data_dir():
    """Return a sample data directory with enough labels to evaluate a classifier."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
