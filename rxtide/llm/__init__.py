"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization, chat formatting and sequence packing.

``jobs`` contains the runnable jobs; every other public module implements one DataFrame transformation. The rest
of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle kernel code by value to ship it with the tasks, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
