"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators select their input columns by
name and ignore all others, so extra columns never cause name collisions. All operators process
full texts of any length and return an empty result for empty input. Each one documents how it
handles nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
