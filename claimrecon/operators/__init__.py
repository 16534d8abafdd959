"""Relational building blocks shared by the jobs: null-safe joins, ordered picks, group flags."""
