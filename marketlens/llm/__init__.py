"""Operators that prepare text corpora for training language models.

Document tables have an integer ``doc_id`` column and a string ``text`` column. Unless an operator
documents otherwise, null text is treated as empty, every input row produces an output row even if
its id is null or duplicated, other columns are ignored or passed through regardless of their
names, texts are never truncated, and empty input produces empty output.
"""
