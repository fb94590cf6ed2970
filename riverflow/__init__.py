"""River-flow naturalisation, water-use and evapotranspiration analytics on Spark."""

import sys

from pyspark import cloudpickle

from riverflow.settings import Box, Period, Plausibility, Settings
from riverflow.sources.tables import Tables

__all__ = ["Box", "Period", "Plausibility", "Settings", "Tables"]

# Pickle the few NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
