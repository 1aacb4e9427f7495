"""Operations that prepare text corpora for language-model training.

Each module holds one operator with its general interface and the job that runs it over a folder of
tables.  Operators take and return DataFrames; work inside tasks uses Arrow batches and numpy where
Spark's own functions cannot express it.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions they run, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
