"""Airfare search analytics on Spark: cleansing, a star-schema warehouse, reports and analysis."""
