"""Corpus preparation for LLM training: scanning, filtering, deduplication, tokenization, sharding.

The operators take and return DataFrames and share these conventions:

- A document is a row with `doc_id` and `text`. Other columns pass through unchanged, unless an
  operator adds a column of the same name, which overwrites the input column.
- Null text is treated as an empty string. Empty input produces empty output.
- When an operator keeps the earlier of two documents, it orders by `doc_id` ascending, nulls last,
  and breaks ties by a hash of the text.
- Rows with the same id and text are duplicates of one document, and each gets the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
