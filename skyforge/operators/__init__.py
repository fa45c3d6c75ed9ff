"""Reusable DataFrame operators: cleaning, profiling, features, models, metrics, ordering, joins, state, ingest, images."""
