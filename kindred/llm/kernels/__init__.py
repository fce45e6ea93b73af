"""Kernels that run inside a Spark task on a batch of texts or a shuffled bucket."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
