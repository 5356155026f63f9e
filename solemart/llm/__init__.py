"""LLM training data preparation: filtering, deduplication, scrubbing and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Row-level operators
append their result columns, replacing any with the same names. Cross-document operators read
only those two columns and return ``doc_id`` with their results.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
