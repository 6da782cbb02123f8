"""Ship task-side Python code with the task itself.

Modules that hold functions run inside Spark tasks (``mapInPandas`` and
friends) register here, so those functions are serialised by value and the
executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
