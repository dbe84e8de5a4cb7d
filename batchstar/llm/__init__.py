"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and the names of its input columns. Operators that add columns
overwrite input columns of the same name and preserve all others. Words are delimited by space, tab,
line feed, vertical tab, form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
