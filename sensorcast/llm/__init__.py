"""Operators for preparing text corpora: quality rules, near-duplicate removal, mixing,
sharding, tokenisation, archives and vector search.

Every operator takes DataFrames and column names; :mod:`sensorcast.llm.jobs` applies
them to a data folder.
"""
