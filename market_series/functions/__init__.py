"""Column expressions, window specs and Arrow UDFs for operations that Spark SQL lacks."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
