"""Preprocessing of text corpora, embeddings and conversations for language model training.

Operators take and return DataFrames. Those that preserve the input columns append their output columns and drop any
input column of the same name; the others read only the columns they name.
"""

import sys

from pyspark import cloudpickle

# Task code is pickled by value, so executors need numpy, pyarrow, xxhash and tokenizers, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
