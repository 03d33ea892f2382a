import pytest

from backroom.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", 8, app_name="backroom-tests",
                      extra={"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    checkpoint_root(s)
    yield s
