"""Operators that turn web pages and documents into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow
these conventions:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Rows with a null id cannot be referenced and are dropped.
* Other columns are never read, so their names and nulls do not matter. Operators that filter or
  rewrite documents pass them through unchanged.
* Empty input produces an empty result with the usual output schema.
* Deduplication keeps the record with the smallest id.

Each operator documents how it handles duplicate rows.
"""
