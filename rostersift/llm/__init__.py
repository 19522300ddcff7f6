"""Text corpus preparation for language model training. See ``README.md`` in this directory.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need dependencies such as numpy and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
