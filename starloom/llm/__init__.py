"""Operators for preparing LLM training data. `queries.py` applies each to a directory of tables."""
