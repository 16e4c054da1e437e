"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Tasks carry the code of these helpers, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
