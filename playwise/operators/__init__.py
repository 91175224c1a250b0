"""Operators on ratings, tags and lists."""

import sys

from pyspark import cloudpickle

# Functions of this package that run in tasks travel with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
