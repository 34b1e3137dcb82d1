"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- Each input row is a separate document, even if its id is null or the row is a duplicate.
- Extra columns pass through, but are overwritten by output columns of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
