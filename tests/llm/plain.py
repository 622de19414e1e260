"""Plain versions of what the operators compute, for comparison on small tables."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def components(nodes: list, linked) -> dict:
    """Each node's smallest reachable node, by comparing all pairs."""
    smallest = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if smallest[b] < smallest[a] and linked(a, b):
                    smallest[a], changed = smallest[b], True
    return smallest
