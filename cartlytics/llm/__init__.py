"""Preparation of language-model training text on Spark.

Sharding, toxicity scoring, URL rules, near-duplicate and repeated-passage
removal, exact vector search, language identification, token files, piece
encoding and benchmark decontamination. Every operator takes and returns
DataFrames; NumPy kernels work on bounded slices inside Spark tasks.

The kernels are sent to the workers by value, so executors need only NumPy
and PyArrow, not a copy of this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
