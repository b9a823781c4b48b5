"""Batch jobs, with one package per subject area.

The modules of a package take DataFrames or paths. Its ``queries`` module runs them over a
directory of tables, and a ``.sql`` file named after a query contains the equivalent plain SQL.
"""
