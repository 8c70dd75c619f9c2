"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` columns.
Null text is treated as empty, text is never truncated, and empty input produces empty output. Extra
columns do not affect an operator. Operators that return the input rows pass those columns through,
and an output column replaces any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
