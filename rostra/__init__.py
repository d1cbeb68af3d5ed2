"""Teaching workload and staffing cost on Spark.

Every query and job is a function of ``(spark, source)``, where ``source`` is a folder of Parquet
exports, the output folder of an earlier job, or a :class:`Tables` object.
"""

import sys

from pyspark import cloudpickle

from rostra.session import build_session
from rostra.sources.snapshots import Tables, open_snapshot
from rostra.sources.tables import open_tables

__all__ = ["Tables", "build_session", "open_snapshot", "open_tables"]

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
