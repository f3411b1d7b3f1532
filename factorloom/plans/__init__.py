"""Predefined jobs: functions that take a session and a data directory and return a DataFrame.

Each job applies operators to the input tables with the project's default parameters. Jobs that
write tables use a new warehouse in the shared scratch directory, so they never modify their inputs.

Each module has a matching ``*_sql`` module with reference queries in DuckDB SQL, written for
clarity rather than speed. The tests compare the results of the two.
"""
