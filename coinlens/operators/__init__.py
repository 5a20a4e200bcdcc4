"""Relational building blocks composed by the reports."""
