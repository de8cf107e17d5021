"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Documents are rows with an integer
``doc_id`` and a string ``text``; operators read no other columns unless documented otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
