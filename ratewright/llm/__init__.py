"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame; `queries` applies them to the tables in a
folder. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
