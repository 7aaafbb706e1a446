"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Its code is pickled by value and shipped
with each task, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
