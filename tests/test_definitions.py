"""Check that every query with a SQL definition matches the DuckDB result."""

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.definitions import load_definition, has_definition
from tests.support import assert_matches_sql, data_dir

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_sample_dataset(spark, many_slices, name):
    dataset_dir = data_dir("sf0.01")
    assert_matches_sql(
        QUERIES[name](spark, dataset_dir), load_definition(name), dataset_dir
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("shop", ["empty_shop", "small_shop"])
def test_query_handles_empty_and_small_datasets(spark, request, shop, name):
    dataset_dir = request.getfixturevalue(shop)
    result_df = QUERIES[name](spark, dataset_dir)
    if has_definition(name):
        assert_matches_sql(result_df, load_definition(name), dataset_dir)
    else:
        result_df.collect()
