"""Preparation of text corpora for language-model training: deduplication, filtering, mixing, tokenising.

Functions of this subpackage that run on executors are shipped by value, so
workers need numpy, pandas and the libraries in use, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
