"""Prepare a text corpus for language model training: filter, deduplicate, tokenize, pack and archive.

Nothing else in the library depends on this package. Its task functions are pickled by value, so executors need the
third-party packages from the ``llm`` extra, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
