"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Its operators follow three conventions: null
text is treated as an empty string, output columns overwrite input columns of the same name, and
other input columns never collide with an operator's internal columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
