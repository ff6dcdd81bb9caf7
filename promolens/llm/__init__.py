"""Operators that turn a text corpus into training data, and their queries.

Each module holds one operator over DataFrames; ``queries`` applies them to a folder of
tables (``documents``, ``pages``, ``embeddings``, ``labels``, ``benchmark``).
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers with the job, so only the driver needs it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
