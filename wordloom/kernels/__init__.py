"""The NumPy that runs inside tasks, on one bounded tile or batch at a time.

These modules import nothing else from the package and travel with the tasks, so the package
need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
