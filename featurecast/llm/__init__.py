"""Preparing text and vector corpora for training language models.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to
a folder of tables. Nothing else in the library imports this subpackage.
Functions that run in Python workers are shipped by value with each job, so
executors need only the third-party packages, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
