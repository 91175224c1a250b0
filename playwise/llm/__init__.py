"""Operators that turn a document corpus and chat logs into language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package that run in tasks travel with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
