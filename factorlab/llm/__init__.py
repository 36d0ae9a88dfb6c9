"""Training-data jobs over text corpora: mixing, de-duplication, tokenizing, scanning and search.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the jobs over whole tables.
Functions that run in Python workers are shipped by value, so workers need only the third-party
libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
