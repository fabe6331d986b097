"""Operators that prepare a text corpus for training language models.

They take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Each text is processed in full, regardless of length.
- Other columns are never read, whatever their names. Filters pass them through unchanged and reports drop them.
- Empty input produces an empty DataFrame with the usual schema.

Nothing else in the library depends on this package.
"""
