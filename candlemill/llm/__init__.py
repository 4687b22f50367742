"""Text corpus preparation for language model training: cleaning, deduplication, tokenization and data layout.

Operators take *documents*: a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, null text is treated as empty, IDs may be null or duplicated, each row is treated as a separate document,
other columns are ignored regardless of their names, and empty input produces empty output.
"""
