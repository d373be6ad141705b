import pytest

from tests.plans import NO_AQE_OR_BROADCAST_CONF, create_session_with_conf


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session without AQE or broadcast joins, so small inputs shuffle like large ones."""
    return create_session_with_conf(
        spark, NO_AQE_OR_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "3"}
    )
