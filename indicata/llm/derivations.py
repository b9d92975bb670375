"""Lightest derivations over a hypergraph of deductions (Knuth's generalisation of Dijkstra).

A deduction derives one item from others at a cost. An agenda holds the derived items and pops
the one with the smallest value; as no deduction makes a value smaller, a popped item is final.
The search ends when the goal is popped.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Hashable, Iterable

Item = Hashable
Value = tuple
# An item, its value, and how it was derived.
Derived = tuple[Item, Value, object]


def lightest_derivation(
    axioms: Iterable[Derived], deduce: Callable[[Item, Value], Iterable[Derived]], goal: Item
) -> tuple[Value | None, dict[Item, object]]:
    """The smallest value of ``goal`` and, per final item, how it was derived.

    ``deduce`` gives what follows from an item that has just become final; items that it combines
    with are looked up by the caller. Its values must not be smaller than the item's own and must
    grow with it. The value is None if the goal cannot be derived.
    """
    agenda = [(value, item, how) for item, value, how in axioms]
    heapq.heapify(agenda)
    final: dict[Item, object] = {}
    while agenda:
        value, item, how = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = how
        if item == goal:
            return value, final
        for other, its_value, its_how in deduce(item, value):
            if other not in final:
                heapq.heappush(agenda, (its_value, other, its_how))
    return None, final
