"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Every document operator follows the same
*corpus rules*, applied by ``corpus.prepare_texts``:

- Null text is treated as an empty string, and rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Other columns are ignored regardless of their names, and empty input produces an empty result.
- Texts are processed whole. Task memory scales with the longest text, never with the size of a group of documents.

Words, lines and passages are compared by 64-bit hashes.
"""
