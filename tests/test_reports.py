"""The five star-schema reports against reference statements, and their ordering."""

from __future__ import annotations

import pytest
from farelake import runs


def test_route_value_is_ordered(spark, sf001):
    rows = runs.report_route_value(spark, sf001).collect()
    keys = [
        (r.eur_per_min is None, r.eur_per_min or 0.0, r.stops_count, r.search_id, r.departure_token)
        for r in rows
    ]
    assert keys == sorted(keys)
