"""NumPy kernels that run inside Spark tasks, each on a bounded subset of the rows.

They are pickled by value and shipped with the task, so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
