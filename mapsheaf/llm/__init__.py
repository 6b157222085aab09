"""Operators that prepare a text corpus for language model training. The rest of the library doesn't depend on them.

Unless noted otherwise, an operator takes *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``.
All operators handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Reports have one row per input row, so duplicate rows are preserved. A null ``doc_id`` stays null.
- Other columns are ignored, regardless of their names. Reports drop them, and filters pass them through.
- Empty input produces empty output.
"""
