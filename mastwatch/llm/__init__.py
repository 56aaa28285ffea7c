"""Operators that prepare a text corpus for training language models: filter, deduplicate, mix, pack and search it.

Nothing else in the library imports this package. It is pickled by value and shipped with each task, so
it doesn't have to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
