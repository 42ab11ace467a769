"""Operators that prepare text for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Each operator reads only
its documented columns, so extra columns may have any name. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
