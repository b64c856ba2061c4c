"""Training corpus preparation: scoring, deduplication, search, mixing and packing.

Unless documented otherwise, an operator reads only the columns listed in its docstring, so other
columns may have any name. IDs are integers.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need dependencies such as NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
