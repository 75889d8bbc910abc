import pytest

from propensity.campaign import history_dataset
from propensity.operators.sampling import FOLD_COUNT
from tests import odd_tables
from tests.support import create_local_session, sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with about 20,000 calls."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small edge-case tables: nulls, duplicates, ties, unusual text and hot keys."""
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write(folder, odd_tables.build())
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory with an empty version of every table."""
    folder = tmp_path_factory.mktemp("empty")
    odd_tables.write(
        folder, {name: rows[:0] for name, rows in odd_tables.build().items()}
    )
    return str(folder)


@pytest.fixture(scope="session")
def odd_data(spark, odd_dir):
    return history_dataset(spark, odd_dir, folds=FOLD_COUNT)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
