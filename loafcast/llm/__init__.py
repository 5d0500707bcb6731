"""Text corpus preparation for language model training: filtering, deduplication, scoring and packing.

The operators take and return DataFrames; `queries` applies each one to the tables in a data directory.
Nothing else in loafcast depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
