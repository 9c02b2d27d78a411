"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables ``documents``, ``benchmark``, ``labels`` and ``pages`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the plan, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
