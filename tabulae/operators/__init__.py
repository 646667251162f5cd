"""Reusable table operators: grouped summaries, linkage, row changes and checks."""
