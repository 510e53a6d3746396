"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators handle edge cases alike:

- Null text is treated as an empty string, and long texts are never truncated.
- A null id is valid and sorts last.
- Rows with the same id and text are duplicates of one document and get the same result.
- Empty input produces an empty result with the usual schema.
- Operators that annotate documents preserve input columns unless a result column has the same name.
"""
