"""Transformations implemented as plain functions that take and return DataFrames."""
