"""Operators for preparing text corpora: cleaning, deduplication, tokenising and archives.

Every operator takes and returns DataFrames. Where Python runs inside tasks it
works on Arrow batches, and its functions ship by value, so executors need the
third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
