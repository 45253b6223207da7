"""Operators that prepare text for training language models.

Each module holds one operator with its general interface and a job of the form
``(spark, tables_dir) -> DataFrame`` that applies it to whole collected tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
