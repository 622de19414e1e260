"""Job-market analytics on Spark: cleaning, enrichment, trends, sketches, models and streams.

Functions that run in Python workers (pandas UDFs, stream state handlers) are
serialised by value with the tasks, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
