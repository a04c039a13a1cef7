"""What worker processes remember from row to row.

A worker serves many jobs, one after another, and lives on between them.
"""

from __future__ import annotations

_filled: tuple[dict, ...] = ()


def keep_only(*caches: dict) -> None:
    """Empty the caches that earlier work has filled in this process, unless they are among ``caches``."""
    global _filled
    for old in _filled:
        if not any(old is cache for cache in caches):
            old.clear()
    _filled = caches
