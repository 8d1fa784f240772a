"""NumPy kernels that run inside tasks, on bounded-size blocks partitioned and shuffled by Spark.

They compute inner products that would require one shuffled row per multiplication in SQL. They are pickled by
value with each task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
