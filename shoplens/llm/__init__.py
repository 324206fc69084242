"""Operators that prepare large text collections for model training.

Every operator takes and returns DataFrames; :mod:`shoplens.llm.jobs` runs
each of them over a folder of tables.
"""
