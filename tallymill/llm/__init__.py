"""Operators that prepare training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
