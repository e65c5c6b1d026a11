"""Game analytics and win-probability forecasting on Apache Spark.

`functions` contains column expressions, `operators` DataFrame transformations, `models` estimators, and `sources`
readers and writers. `plans` and `streaming` combine them into jobs, and `queries` runs each of these by name against
a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
