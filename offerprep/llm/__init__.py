"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; some also use ``lang``
or ``source``. All of these may contain nulls or duplicates, and extra columns may have any name.
Reports return one row per input row, and filters preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
