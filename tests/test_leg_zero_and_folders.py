"""Offers without their first leg, and streams over tables stored as several files."""

from __future__ import annotations

from farelake import runs
from farelake.sources.tables import read_table


def test_stream_reads_a_table_of_several_files(spark, sf0001, tmp_folder):
    responses = read_table(spark, sf0001, "search_responses")
    responses.repartition(3).write.parquet(f"{tmp_folder}/search_responses.parquet")
    found = runs.stream_late_landings(spark, tmp_folder)
    wanted = runs.stream_late_landings(spark, sf0001)
    assert found.count() > 0
    assert found.exceptAll(wanted).count() == 0 and wanted.exceptAll(found).count() == 0
