"""Parsers from the raw tables to typed DataFrames, each with a quarantine side output."""
