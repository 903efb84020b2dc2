"""Operators that prepare training text for language models.

Functions of this package that run inside tasks travel with their code, so the executors need numpy and
pyarrow but no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
