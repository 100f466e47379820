"""Composed jobs: whole refreshes and the named analytics queries."""
