"""Operators that prepare text and embeddings for training language models.

Task code travels to the executors by value, so a cluster's Python workers
need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
