"""A vote warehouse for a song contest, built on PySpark.

Every job is a function of ``(spark, source_dir)`` that returns a DataFrame;
:mod:`tallyhouse.jobs` lists them all.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
