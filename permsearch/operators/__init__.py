"""Operators: functions from DataFrames to a DataFrame, chained with ``transform``."""
