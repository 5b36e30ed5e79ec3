"""Text corpus preparation for language-model training: filtering, deduplication, formatting and tokenization.

Nothing else in the library imports this package. See `README.md` in this directory for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
