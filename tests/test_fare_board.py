"""The fare board in any order of landings, with stops, repeats and late responses."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from farelake import runs
from farelake.sources.tables import read_table
from farelake.streaming import fare_board


def _expected(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW search_responses AS FROM '{folder}/search_responses.parquet'")
    return sorted(map(str, con.sql(fare_board.CURRENT_FARES_SQL).fetchall()))


def _rows(board):
    return sorted(str(tuple(row)) for row in board.collect())


def test_board_equals_reference_statement(spark, sf001):
    found = _rows(runs.stream_current_fares(spark, sf001))
    assert found == _expected(sf001) and len(found) > 100


def test_update_leaves_other_buckets_alone(spark, sf0001, tmp_folder):
    responses = read_table(spark, sf0001, "search_responses")
    fare_board.update_board(spark, responses, tmp_folder)
    before = fare_board.places(spark, tmp_folder)
    one = fare_board.lowest_fares(responses).first()["search_id"]
    fare_board.update_board(spark, responses.where(F.col("search_metadata.id") == one), tmp_folder)
    after = fare_board.places(spark, tmp_folder)
    assert sum(after[bucket] != before[bucket] for bucket in before) == 1 and len(before) > 5
    assert _rows(fare_board.current_fares(spark, tmp_folder)) == _expected(sf0001)
