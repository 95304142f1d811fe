"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Each operator preserves its input columns and adds its output columns, replacing any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
