"""Operators that prepare text and chat corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames, plus a job
``(spark, data_dir) -> DataFrame`` that applies it to the ``documents`` or
``conversations`` table of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers; pickled by value, they need no installed
# package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
