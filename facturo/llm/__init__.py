"""Preparation of text corpora for language-model training, one operator per module.

Every operator takes DataFrames and returns DataFrames; the functions named
``*_of_folder`` run one over the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with the job: executors need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
