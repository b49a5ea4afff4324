import pytest

from tests import odd_fleet
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory containing all ten tables for a small fleet, populated with edge-case rows."""
    return odd_fleet.write_tables(
        tmp_path_factory.mktemp("odd"), odd_fleet.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_fleet.write_tables(tmp_path_factory.mktemp("empty"), {})
