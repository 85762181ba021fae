"""Operators that turn a web-scale text corpus into training data for language models.

A corpus is a table with ``doc_id``, ``text``, ``lang`` and ``source`` columns. Unless documented
otherwise, all operators follow these conventions:

- All columns are nullable. Null text is treated as empty; a null source or language is treated as
  a distinct value.
- Texts are never truncated, regardless of length. Empty input produces empty output.
- IDs need not be unique. Duplicate rows are preserved and receive the same annotations.
- Extra columns are passed through, but are overwritten by output columns of the same name.

Nothing else in the library depends on this package.
"""
