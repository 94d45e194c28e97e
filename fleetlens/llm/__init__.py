"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents (``doc_id``, ``text``), pages (``url``, ``html``) or conversation turns. All
follow these conventions, with operator-specific behavior described in their own docstrings:

- Null text is treated as empty, and text is never truncated.
- A document is identified by its id and text. Rows that match on both are duplicates; rows that share only an id are
  distinct documents. Null ids are valid and sort last.
- An output column overwrites any input column of the same name. All other input columns are preserved.
- Empty input produces empty output with the usual schema.

Nothing else in the library imports this package.
"""
