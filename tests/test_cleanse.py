"""Flattening of landed responses against independent DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import data_dir
from farelake import runs
from farelake.operators import cleanse

CASES = {
    "extract_search_metadata": cleanse.SEARCH_METADATA_SQL,
    "extract_search_parameters": cleanse.SEARCH_PARAMETERS_SQL,
    "explode_price_history": cleanse.PRICE_HISTORY_SQL,
    "flatten_flight_legs": cleanse.FLIGHT_LEGS_SQL,
    "flatten_layovers": cleanse.LAYOVERS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    assert_same(getattr(runs, name)(spark, folder), CASES[name], folder)
