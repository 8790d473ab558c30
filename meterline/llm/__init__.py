"""Operators that prepare text for training language models.

Nothing else in the library imports this subpackage. Its code is pickled by value with each task, so
executors need its dependencies installed but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
