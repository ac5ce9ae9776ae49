"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with ``doc_id`` (bigint) and ``text`` columns; some operators also read ``lang`` and ``source``.
Unless documented otherwise, an operator treats null text as empty, never truncates text, processes every row
even if its id is null or duplicated, ignores extra columns regardless of their names, and returns an empty
result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
