"""Reusable DataFrame operators: keys, lookups, aggregates, checks and models."""
