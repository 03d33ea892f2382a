"""Preparation of text corpora for language models: scoring, filtering, de-duplication, encoding."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so that executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
