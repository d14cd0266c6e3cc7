"""Operators that prepare text for training language models: extraction, filtering, deduplication and tokenization.

All operators follow these conventions:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- Operators that add columns return one row per input row, including duplicates, and preserve the other
  columns. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the same output schema.
- Intermediate tables are written to the shared ``spark.checkpoint.dir`` directory, so they survive executor loss.

The rest of the library does not depend on this package.
"""
