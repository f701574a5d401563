"""Operators that prepare a text corpus for training language models.

All follow the same conventions. Null text is treated as empty. Row-level operators preserve every row,
including duplicates, and append their result columns. An input column with the same name as a result is replaced;
all other columns pass through. Empty input produces an empty result with the same columns.
"""
