"""tabclass: profiling, splitting, rebalancing and classifier evaluation on Spark.

Every operator takes and returns Spark DataFrames.  The package is organised as

* ``sources``    -- reading the measurement feed, ARFF exports and CSV files;
* ``functions``  -- column expressions: seeded hashing, text parsing, statistics;
* ``operators``  -- reusable DataFrame operators (profiling, sampling, models, metrics);
* ``plans``      -- whole jobs composed from the operators, each taking a data folder;
* ``streaming``  -- Structured Streaming versions of the ingest and monitoring jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions run inside Spark tasks (Arrow kernels, pandas UDFs) are shipped with their
# code, so executors need the package neither installed nor on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
