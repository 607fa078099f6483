"""Registry of all built-in queries, keyed by name."""

import inspect
import pkgutil
from importlib import import_module

from debtdrift import plans

_MODULES = [
    import_module(f"{plans.__name__}.{module_info.name}.queries")
    for module_info in pkgutil.iter_modules(plans.__path__)
    if module_info.ispkg
]
QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and inspect.getfullargspec(function).args == ["spark", "data_dir"]
}
