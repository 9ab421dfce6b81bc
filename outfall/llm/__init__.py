"""Text corpus preparation for language-model training: extraction, filtering, deduplication, privacy and mixing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
