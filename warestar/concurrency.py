"""Running independent Spark actions side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

# Concurrent Spark jobs submitted for independent table writes.
PARALLEL_WRITES = 8


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from several driver threads, so small
    tables do not wait for each other; raises the first failure."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
