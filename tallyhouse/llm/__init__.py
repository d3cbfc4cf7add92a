"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Every row is a document,
even if its id is null or duplicated, and null text is treated as empty. Other columns may have
any name; an operator that adds a column overwrites any existing column with that name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
