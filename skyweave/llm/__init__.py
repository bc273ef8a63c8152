"""Operators that turn raw documents into training data for language models.

Operators take DataFrames with ``doc_id`` and ``text`` (``vec_id`` and ``embedding`` for vector search) and follow
these conventions unless documented otherwise:

- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Every row is a document. Rows with a null or duplicate ``doc_id`` get no special handling.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual output schema.

:mod:`skyweave.llm.queries` applies each operator to a directory of tables.
"""
