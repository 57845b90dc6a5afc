"""Corpus preprocessing for LLM training: cleaning, deduplication, scanning and tokenization.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and adds
its results as columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces one output row, so an empty input produces an empty result.
- IDs may be null or duplicated. Rows with the same ID and text get the same results.
- Other columns pass through, but any with the same name as a result column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
