"""Training corpus preparation: deduplication, filtering, mixing, packing and archiving.

Operators take DataFrames, and `queries` applies them to a directory of tables. All operators handle
IDs consistently (see `common.inputs`) and stage intermediate tables in the session's shared
directory, so losing an executor only reruns that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
