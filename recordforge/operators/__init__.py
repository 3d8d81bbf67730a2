"""Reusable DataFrame operators: ordering, relational helpers, integrity and changes."""
