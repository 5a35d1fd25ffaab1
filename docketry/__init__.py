"""Build and measure a corpus of parliamentary documents with Spark."""

import sys

from pyspark import cloudpickle

from docketry.settings import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
