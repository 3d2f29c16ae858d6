import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from hourgrid import MarketData, get_session
from hourgrid.queries.definitions import get_all_queries
from tests.market import write_market, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a half-hour offset and DST to expose any dependence on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
    }
    session = get_session(os.cpu_count(), spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("odd_market"))


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("no_data"))


@pytest.fixture
def market(spark, tmp_path_factory):
    """Return a factory that writes a symbol list and table rows to a raw folder and wraps it in ``MarketData``."""
    return lambda symbols, **tables: MarketData(
        spark, write_tables(tmp_path_factory.mktemp("raw"), symbols, **tables)
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(params=["small_data", "odd_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def query_result(request, spark):
    """Yield a lookup of query results by the ``name`` and ``data`` parameters of the module's tests.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    queries = get_all_queries()
    pool = ThreadPoolExecutor(4)

    def run_query(name: str, folder: str):
        return queries[name](spark, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    futures = {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    yield lambda name, data: futures.pop((name, data)).result()
    pool.shutdown(cancel_futures=True)
