"""Every query of the library by name, for the command line."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll import analytics, models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """The ``*_query`` functions of a session and a folder of tables, named without that suffix."""
    modules = (
        importlib.import_module(module.name)
        for package in (analytics, plans, streaming, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name.removesuffix("_query"): function
        for module in modules
        for name, function in vars(module).items()
        if name.endswith("_query")
    }
