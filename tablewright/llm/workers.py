"""Values that a Python worker keeps between the tasks it runs."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any


def kept(key: Any, make: Callable[[], Any]) -> Any:
    """The value of ``make()``, made once per worker and key.

    Spark reuses its Python workers, while the functions of this package
    arrive anew with each task; the values therefore live in a module of their
    own.  Only results that can be made again at any time belong here.
    """
    store = sys.modules.setdefault("tablewright_kept", types.ModuleType("tablewright_kept")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]
