"""LLM training data preparation: text extraction, filtering, deduplication, mixing and token files.

Nothing else in the library depends on this package. Operators select only the columns they need, so
extra input columns never cause name collisions. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
