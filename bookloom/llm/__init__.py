"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with `doc_id bigint` and `text string`, and follow these conventions:

- Null text is treated as empty, and each text is processed in full. Memory per task is a fixed working
  set plus a multiple of the size of its longest text.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Row-wise operators return one row per input row, including rows with null or duplicate ids.
  Operators that compare documents reference them by id, so they work on the output of
  `corpus.deduplicate_by_doc_id`.
"""
