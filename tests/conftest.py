import tempfile

import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-checkpoints-"))
    yield session
    session.stop()
