import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from rows import odd_rows, table


@pytest.fixture(scope="session")
def odd(spark):
    return table(spark, odd_rows())


@pytest.fixture(scope="session")
def nothing(spark):
    return table(spark, [])
