"""State that a Python worker keeps between tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any


def once_per_worker(key: Any, make: Callable[[], Any]) -> Any:
    """The object for ``key``, made at its first use in this worker process.

    Functions reach the workers anew with each task, along with their modules'
    globals, so what is costly to build is kept under a module name of its own.
    """
    held = sys.modules.setdefault("warestar_worker_state", types.SimpleNamespace(made={})).made
    if key not in held:
        held[key] = make()
    return held[key]
