"""Market-data analytics on Spark: equity ticks, continuous futures and bond auctions."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the NumPy helpers used inside tasks are shipped with the job and the
# package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
