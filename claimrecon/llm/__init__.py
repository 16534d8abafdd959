"""Operators for preparing language-model training data.

Each module holds one operator and the queries that apply it to a folder of
tables.  Nothing outside this subpackage imports it.
"""
