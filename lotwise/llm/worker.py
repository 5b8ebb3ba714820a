"""What a Python worker remembers from one batch of rows to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable

_kept: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], object]) -> object:
    """What ``make`` gives, made once for each worker.

    A worker keeps one such thing at a time. Spark uses its workers again for later stages, which
    would otherwise carry along the memory of all stages before.
    """
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Forget what earlier stages left; for stages that keep nothing themselves."""
    _kept.clear()
