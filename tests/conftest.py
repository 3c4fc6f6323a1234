import os

import pytest

from data import data_root
from sessions import spark

__all__ = ["spark", "small_dir"]


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")
