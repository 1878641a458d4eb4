import pytest

from tallystar.sources.inputs import Inputs
from tests.builders import write_tables
from tests.messy_tables import generate_messy_tables


@pytest.fixture(autouse=True)
def beyond_the_broadcast_threshold(settings):
    """Make Spark plan joins as if the tables were too large to broadcast automatically."""
    settings("spark.sql.autoBroadcastJoinThreshold", "1")


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    return Inputs(spark, write_tables(tmp_path, generate_messy_tables(seed=5)))
