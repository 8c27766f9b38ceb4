"""Operators that turn a large text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null text is
treated as empty, ids may be null or duplicated, each input row produces one output row, empty input produces empty
output, and additional columns may have any name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
