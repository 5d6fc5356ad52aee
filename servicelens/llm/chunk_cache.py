"""Token ids of texts, looked up by white-space-led chunks.

Byte-level BPE with the usual split pattern never joins text across the
border between a visible character and the white space after it.  A text can
therefore be cut there, and the ids of each chunk (``" word,"``) can be
reused wherever the chunk returns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_RUNS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: A space next to other white space, or a mark that chunks() needs for itself.
_UNEVEN = re.compile(f" (?:(?=[{SPACES}]|$)|(?<=[{SPACES}] ))")
#: Marks that the split pattern always parts from a letter or digit before them.
MARKS = frozenset(".,;:!?")
#: Characters of text whose chunks are looked up together.
BLOCK_CHARS = 1 << 20


def chunks(text: str) -> list[str]:
    """Cut ``text`` before every white-space run that follows a visible character."""
    if "\0" in text or _UNEVEN.search(text):
        return _RUNS.findall(text)
    found = text.replace(" ", "\0 ").split("\0")
    return found if found[0] else found[1:]


class ChunkIds:
    """Little-endian 32-bit ids by chunk; ``learn`` encodes the chunks not seen yet.

    The table is emptied when it holds ``max_entries``, which bounds memory
    and changes no result.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable[bytes]], max_entries: int = 800_000):
        self.known: dict[str, bytes] = {}
        self.learn = learn
        self.max_entries = max_entries

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; new chunks of about ``BLOCK_CHARS`` of text are learned together."""
        held, size = [], 0
        for text in texts:
            held.append(chunks(text or ""))
            size += len(text or "")
            if size >= BLOCK_CHARS:
                yield from self._joined(held)
                held, size = [], 0
        yield from self._joined(held)

    def _joined(self, block: list[list[str]]) -> Iterator[bytes]:
        used = set().union(*block)
        new = used.difference(self.known)
        if len(self.known) + len(new) > self.max_entries:
            self.known.clear()
            new = used
        closed = [c for c in new if c[-1] in MARKS and c[-2:-1].isalnum() and c[-2].isascii()]
        parts = {c[:-1] for c in closed}.union(c[-1] for c in closed)
        plain = sorted(new.difference(closed).union(parts).difference(self.known))
        if plain:
            self.known.update(zip(plain, self.learn(plain)))
        for c in closed:
            self.known[c] = self.known[c[:-1]] + self.known[c[-1]]
        for chunk_list in block:
            yield b"".join(map(self.known.__getitem__, chunk_list))
