"""Operators that prepare text corpora for language-model training.

Functions that run in Spark's Python workers are sent to them with the job, so
the workers need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
