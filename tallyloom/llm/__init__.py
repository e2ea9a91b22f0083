"""Prepare text corpora for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is always
treated as empty. Other columns are ignored, or passed through unchanged by operators that return the
documents. An output column overwrites an input column of the same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
