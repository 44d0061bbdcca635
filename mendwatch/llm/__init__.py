"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Operators leave other columns unchanged, except
that an output column overwrites one with the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
