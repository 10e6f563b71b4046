"""Operators for preparing language-model training data at scale.

Each module holds one operator with a general interface over DataFrames and
the job that applies it to a folder of tables.  Nothing else in ``quire``
imports this subpackage.
"""
