"""Every named query on a sample shop, an awkward one and an empty one."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, get_physical_plan
from tillroll.crosscheck import list_crosscheck_names, load_crosscheck_sql
from tillroll.queries import all_queries
from tillroll.session import session_settings
from tillroll.storage.scratch import materialize

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_crosscheck_names())
FORBIDDEN_PLAN_OPERATORS = (
    "EvalPython",
    "InPandas",
    "InArrow",
    "CartesianProduct",
    "NestedLoopJoin",
)
RUN_NAME_KEY = "spark.tillroll.test.run"


class Outcome(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(scope="module", params=["sample_shop", "awkward_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run_query(spark):
    """Runs a query in a session of its own, noting the plan of all that it writes on the way."""
    written = defaultdict(list)

    def noting(write):
        def note_and_write(writer, *args, **options):
            written[writer._df.sparkSession.conf.get(RUN_NAME_KEY, "")].append(
                get_physical_plan(writer._df)
            )
            return write(writer, *args, **options)

        return note_and_write

    def run(query, data_dir: str, settings: dict) -> Outcome:
        session = spark.newSession()
        with session_settings(session, {**settings, RUN_NAME_KEY: query.__name__}):
            result = query(session, data_dir)
            rows = result.toArrow()
        return Outcome(
            rows,
            "\n".join([*written.pop(query.__name__, []), get_physical_plan(result)]),
        )

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "text", "save"):
            patch.setattr(DataFrameWriter, name, noting(getattr(DataFrameWriter, name)))
        yield run


@pytest.fixture(scope="module")
def outcome_of(run_query, shop, awkward_shop, request):
    """Run the selected queries side by side, the awkward shop's as if it were large and skewed."""

    def run(name: str) -> Outcome:
        return run_query(
            QUERIES[name], shop, LARGE_DATA_SETTINGS if shop == awkward_shop else {}
        )

    calls = (
        item.callspec
        for item in request.session.items
        if "outcome_of" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        runs = {
            name: pool.submit(run, name)
            for name in {call.params["name"] for call in calls}
        }
    return lambda name: runs[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_agrees_with_its_sql(name, shop, outcome_of):
    assert_matches_sql(outcome_of(name).rows, load_crosscheck_sql(name), shop)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_runs_in_the_jvm_without_a_cross_join(name, outcome_of):
    assert [
        operator
        for operator in FORBIDDEN_PLAN_OPERATORS
        if operator in outcome_of(name).plan
    ] == []


def test_a_cross_join_shows_even_behind_a_stored_table(run_query):
    def hides_a_cross_join(spark, _):
        return materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))

    assert any(
        operator in run_query(hides_a_cross_join, "", {}).plan
        for operator in FORBIDDEN_PLAN_OPERATORS
    )
