"""Prepare text for language model training: extraction, filtering, deduplication, search and tokenization.

Nothing else in the library depends on this package. Its task code is pickled by value and shipped with each
job, so executors only need the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
