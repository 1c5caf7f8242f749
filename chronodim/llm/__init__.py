"""Preparation of text corpora for language-model training: filters, deduplication, archives and mixing."""

import sys

from pyspark import cloudpickle

# Functions run inside tasks travel with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
