"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise, null text is treated
as empty, every input row (including duplicates) gets its own result, and an output column overwrites an input column
of the same name. Texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its array code ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
