"""Factory and purchasing analytics on Apache Spark.

Each package depends only on those listed before it: ``runtime`` (session and scratch directory),
``functions`` (column expressions), ``operators`` (DataFrame transforms), ``sources`` (readers,
writers and persisted state), ``jobs`` (batch jobs), then ``streaming`` and the predefined ``plans``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
