"""Operators that prepare text and vector corpora for training language models.

Every operator takes and returns DataFrames; the functions that take
``(spark, data_dir)`` apply them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the jobs, so it needs
# to be installed only where the session is.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
