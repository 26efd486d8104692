"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenising."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
