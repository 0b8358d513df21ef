"""Operators that turn a corpus into training data for language models.

A corpus is a DataFrame with a long `doc_id` column and a string `text` column. Each operator first
selects the columns it needs, so extra columns cannot cause name collisions. Texts are never truncated,
regardless of length. No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
