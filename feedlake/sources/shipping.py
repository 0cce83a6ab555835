"""Ship executor-side Python code with the task instead of installing the package.

Functions run by ``mapInPandas`` are pickled by reference by default, which
needs ``feedlake`` importable on every executor.  Registering their module
for pickling by value sends the code with each task, so a cluster needs no
installed copy of the library.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
