"""Check the reports against hand-computed results that are independent of their code and SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from beatledger.plans.catalog import get_all_queries
from tests.awkward_tables import write_tables
from tests.samples import collect_sorted_rows
from tests.worked_examples import EXAMPLES


def rounded_row_counts(rows):
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since query planning dominates the runtime on tables this small."""

    def run_example(name, data_dir):
        return collect_sorted_rows(
            get_all_queries()[name](
                spark.newSession(), write_tables(data_dir, EXAMPLES[name]()[0])
            )
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_rows(results, name):
    _, expected = EXAMPLES[name]()
    assert rounded_row_counts(results[name].result()) == rounded_row_counts(expected)
