"""Corpus preparation for LLM training: scanning, filtering, deduplication and packing.

All operators follow these conventions and document any additional edge cases:

- Documents are rows with `doc_id` and `text` columns. Null text is treated as an empty string.
- Every input row gets a result, including rows with a null id and duplicate rows.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the same output schema.
"""
