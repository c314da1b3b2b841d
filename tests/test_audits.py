"""Audits across tables, on the small tables and made-up losses."""

from __future__ import annotations

from farelake import runs
from farelake.operators import audits, cleanse
from farelake.sources.tables import read_table


def test_reconcile_finds_what_is_missing(spark, sf0001):
    responses = read_table(spark, sf0001, "search_responses").where("search_metadata.id IS NOT NULL")
    tables = cleanse.cleansed_tables(responses)
    states = lambda found: {(r.search_id, r.status) for r in found.collect()}
    whole = states(audits.reconcile(responses, tables))
    assert whole and {status for _, status in whole} == {"complete"}
    lost = tables["flights"].first()["search_id"]  # as if one leg of this search had been lost
    legs = tables["flights"].where(f"search_id <> '{lost}' OR leg_number > 0")
    assert whole - states(audits.reconcile(responses, tables | {"flights": legs})) == {(lost, "complete")}
    none = {name: df.where("false") for name, df in tables.items()}
    assert {s for _, s in states(audits.reconcile(responses, none))} == {"not_cleansed"}
    assert {s for _, s in states(audits.reconcile(responses.where("false"), tables))} == {"not_landed"}


def test_star_key_audit_matches_anti_joins(spark, sf0001):
    state = runs._star(spark, sf0001, runs.star.FACT_TABLES, runs.star.DIMENSION_TABLES)
    rows = audits.star_key_audit(state).collect()
    assert len(rows) == 24
    for r in rows[::5]:
        table, column = audits.key_target(r.key_column)
        fact, known = state[r.table_name], state[table].select(column).withColumnRenamed(column, "_known")
        unmatched = fact.where(f"{r.key_column} IS NOT NULL").join(known, fact[r.key_column] == known["_known"], "left_anti")
        assert (r.n_rows, r.n_null, r.n_unmatched) == (
            fact.count(), fact.where(f"{r.key_column} IS NULL").count(), unmatched.count()
        )
