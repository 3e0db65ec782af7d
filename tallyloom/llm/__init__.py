"""Corpus preparation for LLM training: filtering, deduplication, scanning, tokenization, sharding and search.

All operators take a DataFrame and column names, and handle edge cases consistently:

- Null text is treated as empty. IDs may be null or duplicated; no result relies on their uniqueness.
- Operators that add columns return one row per input row, so duplicate rows are preserved.
- Other columns pass through unchanged, unless an output column with the same name overwrites them.
- Empty input produces an empty DataFrame with the usual output schema.
- Documents are processed in full. Task memory depends on the longest document, not on corpus size.

No other part of the library imports this package.
"""
