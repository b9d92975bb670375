"""Preparation of text corpora for language-model training: filtering, deduplication,
mixing, packing, search and chat formatting over tables of any size."""

import sys

from pyspark import cloudpickle

# Task code travels with each job, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
