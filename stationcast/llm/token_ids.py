"""Encode texts with a public byte-level BPE tokenizer, quickly.

The tokenizer first cuts a text at its added tokens, such as the end-of-text
mark, which have ids of their own. It splits the rest into parts at white space
and encodes each part alone, so equal parts always get equal ids.
``TextEncoder`` splits the same way, keeps the ids of parts it has met, and
calls the tokenizers library for new parts only.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
VOCABULARY = 50_257
END_ID = 0

# Characters the tokenizer takes as white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space but for the last character before a word; a word with the space
# before it; one other white-space character.
_PARTS = re.compile(f"[{SPACE}]+(?![^{SPACE}])| ?[^{SPACE}]+|[{SPACE}]")
# Texts without these split at each single space and line end.
_UNUSUAL = re.compile(f"[{SPACE}][{SPACE}]|[\0\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_JOINED = 200


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the vocabulary file in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Parts(dict):
    """Numbers parts as they are first looked up and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        self.new.append(part)
        return number


def split_parts(text: str) -> list[str]:
    """The parts that the tokenizer encodes alone (some may be empty), in a text without added tokens."""
    if _UNUSUAL.search(text):
        return _PARTS.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class TextEncoder:
    """Token ids of texts; equal to ``encode(text, add_special_tokens=False)``.

    ``keep`` bounds the parts held in memory; beyond it the store starts anew.
    """

    def __init__(self, path: str, keep: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Of tokens that start at one place the longest counts; without tokens nothing matches.
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.keep = keep
        self._reset()

    def _reset(self) -> None:
        self.seen = _Parts()
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)
        self.lengths = np.zeros(1 << 18, np.int64)
        self.used = 0
        self.known = 0

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        """Add the ids of new parts: those of part k end at ends[k].

        Many short calls cost more than a few long ones, so parts that end in
        no white space are encoded joined by line ends, which stay apart.
        """
        plain = np.fromiter((bool(p) and not p[-1].isspace() and "\n" not in p for p in parts),
                            bool, len(parts))
        lengths = np.zeros(len(parts), np.int64)
        joined = [p for p, ok in zip(parts, plain) if ok]
        flat = np.fromiter(
            (i for ids in self._encoded(["\n".join(joined[k:k + _JOINED]) + "\n"
                                         for k in range(0, len(joined), _JOINED)])
             for i in ids), np.uint32)
        stops = np.flatnonzero(flat == self.line_end[0])
        lengths[plain] = np.diff(stops, prepend=-1) - 1
        flat = np.delete(flat, stops)
        rest = self._encoded([p for p, ok in zip(parts, plain) if not ok])
        lengths[~plain] = [len(ids) for ids in rest]
        ends = np.zeros(len(parts), np.int64)
        ends[plain] = np.cumsum(lengths[plain])
        ends[~plain] = len(flat) + np.cumsum(lengths[~plain])
        flat = np.concatenate([flat, np.fromiter((i for ids in rest for i in ids), np.uint32)])
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.known + len(parts) > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.ends[self.known:self.known + len(parts)] = self.used + ends
        self.lengths[self.known:self.known + len(parts)] = lengths
        self.used += len(flat)
        self.known += len(parts)

    def _split(self, text: str) -> list[str]:
        """The parts of a text, added tokens as parts of their own."""
        parts, at = [], 0
        for token in self.added.finditer(text):
            parts += split_parts(text[at:token.start()])
            parts.append(token.group())
            at = token.end()
        return parts + split_parts(text[at:]) if at else split_parts(text)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        if len(self.seen) > self.keep:
            self._reset()
        parts: list[str] = []
        counts = [0]
        for text in texts:
            parts += self._split(text)
            counts.append(len(parts))
        which = np.fromiter(map(self.seen.__getitem__, parts), np.int64, len(parts))
        if self.seen.new:
            self._learn(self.seen.new)
            self.seen.new = []
        lengths = self.lengths[which]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        first = self.ends[which] - lengths - bounds[:-1]
        ids = self.ids[np.repeat(first, lengths) + np.arange(bounds[-1])]
        return ids, np.diff(bounds[counts])


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, so tasks share the parts it has met."""
    return TextEncoder(path)
