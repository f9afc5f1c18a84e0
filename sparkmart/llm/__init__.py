"""Operators that prepare text corpora for training language models.

Code of this package that runs inside tasks travels with the job, so executors need the third-party
libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
