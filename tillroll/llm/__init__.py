"""Preparing text corpora for language-model training: filters, deduplication and tokenization.

Nothing else in the library imports this package. Operators that return their input rows keep every
column, and a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
