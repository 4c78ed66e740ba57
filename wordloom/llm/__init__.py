"""Corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package. Code that runs inside tasks is pickled by value,
so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
