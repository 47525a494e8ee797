"""Operators that turn a web corpus into training data for language models.

Nothing else in the library depends on this package. Row-level operators return a column expression,
so they add no shuffle and never collide with existing column names. The other operators take
DataFrames and read only the columns they reference.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
