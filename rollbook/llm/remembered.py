"""Words that a worker has encoded before.

Tokenizers split a text at blanks before anything else, so a corpus needs each
distinct word encoded once for each worker, not once for each occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence


class Remembered:
    """Maps strings to what ``encode`` makes of them, and forgets all when it holds over ``most``."""

    def __init__(self, encode: Callable[[list[str]], Sequence], most: int = 1_000_000, part: int = 10_000):
        self.encode, self.most, self.part = encode, most, part
        self.known: dict[str, object] = {}

    def learn(self, texts: list[list[str]]) -> dict[str, object]:
        """A mapping that holds every string in ``texts``."""
        new = list(set().union(*texts).difference(self.known))
        if len(self.known) + len(new) > self.most:
            self.known = {}
            new = list(set().union(*texts))
        for i in range(0, len(new), self.part):
            some = new[i : i + self.part]
            self.known.update(zip(some, self.encode(some)))
        return self.known
