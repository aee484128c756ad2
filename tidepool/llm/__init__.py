"""Operators that prepare text corpora for language-model training.

Every module holds one operator with its own interface; ``queries`` applies them to a
folder of tables (``documents``, ``pages``, ``benchmark``) with production parameters.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so the package needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
