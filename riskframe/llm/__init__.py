"""Operators that turn a raw text corpus into training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that add columns
pass all other columns through, overwriting any existing column that has the same name as a new one.
"""
