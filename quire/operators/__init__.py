"""Reusable relational building blocks composed by the jobs in ``quire.plans``."""
