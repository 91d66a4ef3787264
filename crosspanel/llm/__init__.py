"""Operators for preparing language-model training data.

Each module holds one operator as a function from DataFrames to a DataFrame;
``jobs`` applies them to the landed text tables.  Task functions travel to the
Python workers by value, so executors need no installed copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
