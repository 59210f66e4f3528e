"""Batch operators: joins, aggregations, rankings and scores."""
