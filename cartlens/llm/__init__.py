"""Preparing text for language-model training: operators over documents,
embeddings, web pages and conversations.

Functions of this package that run inside Spark tasks are shipped with the
tasks, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
