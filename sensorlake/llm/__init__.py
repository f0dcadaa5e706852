"""Operators that prepare training text and vectors at scale.

Each module holds one operator: a function that takes DataFrames and returns one.
``jobs`` applies them to a folder of tables with production parameters.
"""
