"""Operators that turn raw documents into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- it returns one row per input row, including duplicates and null ids, and no rows for empty input;
- null text is treated as an empty string, and long text is never truncated;
- other columns pass through, but any with the same name as an output column are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
