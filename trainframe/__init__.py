"""Supervised learning pipelines on Spark, from raw CSV files to trained and evaluated networks."""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
