"""Paths as streams take them."""

from __future__ import annotations


def stream_path(path: str) -> str:
    """``path`` as a pattern that matches only itself.

    A stream refuses a plain path to a single file but takes patterns, which may name a
    file as well as a folder of part files.
    """
    path = path.rstrip("/")
    return path if set(path) & set("*?[]{}") else f"{path[:-1]}[{path[-1]}]"
