"""What a Python worker keeps from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The worker's object for ``key``, made when first asked for.

    Workers serve one operator after another, so only the latest object stays;
    the caches of operators that are done don't add up.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
