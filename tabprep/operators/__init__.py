"""DataFrame -> DataFrame operators: relational steps, profiles, cleaning,
features, statistics, regression, clustering and distribution tables."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the jobs, so it needs
# to be installed only where the session is.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
