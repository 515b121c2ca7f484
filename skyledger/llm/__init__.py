"""Operators that prepare a text corpus for training language models.

They share these conventions:

- A document table has ``doc_id`` and ``text`` columns. Null text is treated as empty, and texts are never truncated.
- Ids may be null or duplicated. Each operator documents how it handles them. Empty input gives an empty result.
- Extra columns never affect an operator. An input column with the same name as an output column is overwritten.
- The input may be scanned more than once, so it should be a stored table or be derived deterministically from one.
- Intermediate tables are written to the shared directory of ``skyledger.scratch``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
