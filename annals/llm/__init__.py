"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""

from pyspark import cloudpickle

import annals

# The kernels are shipped with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(annals)
