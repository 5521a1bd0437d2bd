"""Text corpus preprocessing for language model training.

The operators take and return DataFrames; ``queries`` applies each to its input table. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
