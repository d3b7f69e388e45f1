"""Corpus preparation for language-model training: extraction, filtering, scrubbing, tokenization.

Most operators add columns to the input DataFrame and preserve its rows, overwriting any input
column that shares a name with an output column. Operators that return a different schema document
it. In all operators, duplicate rows are counted separately, null text is treated as empty, and
empty input produces empty output. ``queries`` applies the operators to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
