"""Operators that turn raw documents, web pages and conversations into training data for language models.

All operators process whole texts of any length that fits in a row, and return an empty result for empty input. They
read only the columns listed in their docstrings, so other columns cannot collide with their internal ones. Those
docstrings also describe how nulls, ties and duplicate rows are handled.
"""
