"""Preparation of training text for language models.

Scoring, deduplication, decontamination, formatting, filtering and mixing of
documents, each as Spark DataFrame jobs.  Functions that run on executors
are shipped by value, so executors need numpy, pyarrow and xxhash but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
