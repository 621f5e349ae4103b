"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator
returns one row per input row, including duplicates, and preserves all other columns. An input
column with the same name as an output column is overwritten.

Task code is pickled by value, so this package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
