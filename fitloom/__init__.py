"""Feature engineering, text processing, model training and evaluation on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the Arrow helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
