"""Corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise:

- Null text is treated as empty, and text of any length is processed without truncation.
- Every row produces a result, including duplicate rows and rows with a null id.
- Empty input produces empty output with the usual schema.
- Extra columns never affect an operator. When they are passed through, the operator's output
  columns replace any with the same name.
"""
