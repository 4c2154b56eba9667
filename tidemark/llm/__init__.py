"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a corpus folder.

Functions of this package run inside Python workers.  They travel to the
workers by value, so a cluster needs the libraries they use but no installed
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
