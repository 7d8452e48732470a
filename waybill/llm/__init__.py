"""Operators that turn web pages and documents into training data for language models.

Nothing else in Waybill depends on this package. `waybill.llm.queries` applies each operator to its table.

Row-level operators return their input with result columns added. A result column overwrites any input column with the
same name, and all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
