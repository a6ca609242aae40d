"""Operators that prepare text corpora for training language models.

Each operator is a DataFrame transformation in its own module. ``queries`` applies them to
the tables in a directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package with the tasks so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
