"""Apartment-listing analytics on Spark: from crawled pages to stores, reports and models."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run inside tasks are serialized with the task and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
