"""Submitting independent Spark jobs at the same time.

Layers write one table per entity or view; those writes do not depend on each other,
so they are submitted from separate threads of the driver and Spark's scheduler runs
their tasks side by side. A small table then no longer leaves the cluster idle while
the next one waits its turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")


def each(fn: Callable[[T], R], items: Iterable[T], workers: int | None = None) -> list[R]:
    """``[fn(x) for x in items]`` with the calls running concurrently; results keep the
    input order and the first error is raised."""
    items: Sequence[T] = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=workers or len(items)) as pool:
        return list(pool.map(fn, items))
