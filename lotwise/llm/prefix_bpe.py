"""Byte-level BPE by dynamic programming over prefixes.

BPE has a property that greedy merging hides: the encoding of a text's prefix ends in exactly one
token, and what stands before that token is the encoding of the shorter prefix. So one last token
for each byte prefix holds the encodings of all prefixes at once. The last token of a prefix is
the one vocabulary entry that ends there and that merging leaves apart from the token before it.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from math import inf

import regex

#: White space as Unicode defines it; Python's own ``\s`` also takes four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A match depends on no character this far behind its start and two behind its end.
REACH = 3
#: Results that a worker remembers for each kind of question, and characters of the encoded pieces that it knows.
REMEMBERED, KNOWN_CHARACTERS = 150_000, 2_000_000
#: Stands for the token before the first one.
NONE = 0x7FFFFFFF
FAR_CHARACTERS = re.compile("[\U00010000-\U0010ffff]")


@cache
def piece_pattern(last: int) -> re.Pattern[str]:
    """The split pattern of byte-level vocabularies, for texts without characters beyond code point ``last``.

    The letter and number classes are spelled out for ``re``, which splits several times as fast as
    ``regex`` as long as the classes stay within 16 bits.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, last + 1)]))

    def ranges(kind: str) -> str:
        runs = regex.finditer(rf"\p{{{kind}}}+", characters)
        return "".join(f"\\U{ord(run[0][0]):08x}-\\U{ord(run[0][-1]):08x}" for run in runs)

    letter, number = ranges("L"), ranges("N")
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+"
        f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


def pattern_for(text: str) -> re.Pattern[str]:
    return piece_pattern(0xFFFF if text.isascii() or not FAR_CHARACTERS.search(text) else 0x10FFFF)


class Remembered(dict):
    """Results by key, worked out on first use; emptied when it is full, so its memory is bounded."""

    def __init__(self, make: Callable[[object], object]) -> None:
        self.make = make

    def __missing__(self, key: object) -> object:
        if len(self) >= REMEMBERED:
            self.clear()
        made = self[key] = self.make(key)
        return made


class PrefixBpe:
    """A vocabulary whose pieces are encoded by their prefixes' last tokens."""

    def __init__(self, ids: dict[bytes, int], pair_rank: Callable[[bytes, bytes], int | None], whole: bool) -> None:
        """``pair_rank``: when two neighbours merge, None for never; ``whole``: a piece that is a token stays one."""
        self.ids, self.pair_rank, self.whole = ids, pair_rank, whole
        self.tokens = {i: t for t, i in ids.items()} | {NONE: b""}
        sizes: dict[bytes, set[int]] = {}
        for token in ids:
            sizes.setdefault(token[-3:], set()).add(len(token))
        #: By the last three bytes before a position: the lengths of the tokens that can end there, longest first.
        self.sizes = Remembered(lambda tail: sorted({n for i in range(3) for n in sizes.get(tail[i:], ())}, reverse=True))
        self.states = Remembered(lambda token: self.merges(self.tokens[token]))
        self.apart = Remembered(self.stay_apart)

    def merges(self, token: bytes) -> list[tuple[float, bytes, bytes]] | None:
        """Plain BPE of one token's bytes: for each state, the next merge's rank, and the first and last part.

        None if the bytes don't end up as one token.
        """
        parts, states = [token[i : i + 1] for i in range(len(token))], []
        while len(parts) > 1:
            ranks = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.pair_rank(*pair)) is not None]
            if not ranks:
                return None
            rank, i = min(ranks)
            states.append((rank, parts[0], parts[-1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*states, (inf, token, token)]

    def stay_apart(self, pair: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens (of no left one: the right one).

        Until a merge crosses their border, each token merges as it does alone. So both lists of states
        are followed together, lowest rank first and the left one on ties, to see whether one crosses.
        """
        left, right = self.states[pair >> 32], self.states[pair & 0xFFFFFFFF]
        if left is None or right is None:
            return False
        if pair >> 32 == NONE:
            return True
        i = j = 0
        while True:
            (next_left, _, last), (next_right, first, _) = left[i], right[j]
            crossing = self.pair_rank(last, first)
            if crossing is not None and crossing < next_left and crossing <= next_right:
                return False
            if next_left == next_right == inf:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """For each prefix of one piece, from the empty one, the id of its encoding's last token.

        ``known``: the list for a beginning of ``data``, which is then only carried on.
        """
        last = list(known or [NONE])
        ids, apart, sizes = self.ids, self.apart, self.sizes
        for end in range(len(last), len(data) + 1):
            for size in sizes[data[end - 3 if end > 3 else 0 : end]]:
                if size <= end and (token := ids.get(data[end - size : end])) is not None:
                    if apart[last[end - size] << 32 | token]:
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for the byte {data[end - 1]}")
        return last

    def piece(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """Token ids of one piece; ``last``: its ``last_tokens``, if they are known."""
        if self.whole and data in self.ids:
            return [self.ids[data]]
        last, end, found = last or self.last_tokens(data), len(data), []
        while end:
            found.append(last[end])
            end -= len(self.tokens[last[end]])
        return found[::-1]

    def prefix_counts(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """For each prefix of one piece, from the empty one, its number of tokens; ``last`` as for ``piece``."""
        last, counts = last or self.last_tokens(data), [0]
        for end in range(1, len(last)):
            whole = self.whole and data[:end] in self.ids
            counts.append(1 if whole else counts[end - len(self.tokens[last[end]])] + 1)
        return counts


class KnownPieces(dict):
    """Results by piece, for a worker that meets most pieces again and again."""

    def __init__(self, bpe: PrefixBpe, result: Callable[[bytes, list[int]], object]) -> None:
        """``result``: what to keep of a piece and its ``last_tokens``."""
        self.bpe, self.result, self.characters = bpe, result, 0

    def learn(self, pieces: set[str]) -> None:
        """Make sure that all ``pieces`` are known; earlier ones are forgotten when they take too much memory.

        New pieces are taken in order, and each carries on from the beginning it shares with the one before.
        """
        if self.characters > KNOWN_CHARACTERS:
            self.clear()
            self.characters = 0
        before, last = b"", [NONE]
        for piece in sorted(p for p in pieces if p not in self):
            data, same = piece.encode(), 0
            for old, new in zip(before, data):
                if old != new:
                    break
                same += 1
            before, last = data, self.bpe.last_tokens(data, last[: same + 1])
            self[piece] = self.result(data, last)
            self.characters += len(piece)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens with their ranks, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def from_ranks(content: bytes) -> PrefixBpe:
    """The vocabulary of a rank file, whose tokens merge in the order of their ranks."""
    ids = read_ranks(content)
    return PrefixBpe(ids, lambda left, right: ids.get(left + right), whole=True)


def byte_symbols() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def from_json(content: bytes) -> tuple[PrefixBpe, list[str]]:
    """A vocabulary with its list of merges, and the special strings that are one token wherever they stand."""
    stored, symbols = json.loads(content), byte_symbols()
    special = [t["content"] for t in stored["added_tokens"]]
    to_bytes = lambda text: bytes(symbols[c] for c in text)
    ids = {to_bytes(token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
    merges = {(to_bytes(left), to_bytes(right)): rank for rank, (left, right) in enumerate(pairs)}
    return PrefixBpe(ids, lambda left, right: merges.get((left, right)), whole=False), special


class Encoded:
    """A text's token ids, kept by piece so that edits re-encode only what they touch."""

    def __init__(self, bpe: PrefixBpe, text: str = "") -> None:
        self.bpe, self.text = bpe, ""
        self.starts: list[int] = []
        self.pieces: list[list[int]] = []
        self.replace(0, 0, text)

    @property
    def ids(self) -> Iterator[int]:
        return (i for piece in self.pieces for i in piece)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``.

        Pieces before the edit stay, but for those that looked at what has changed. Behind it,
        splitting goes on until a piece begins where an old one began; from there all is as before.
        """
        ends = [*self.starts[1:], len(self.text)]
        keep = len(self.starts)
        while keep and max(ends[keep - 1] + 2, self.starts[keep - 1] + REACH) > start:
            keep -= 1
        at = ends[keep - 1] if keep else 0
        shift = len(text) - (end - start)
        old = {s + shift: n for n, s in enumerate(self.starts) if s >= end}
        self.text = self.text[:start] + text + self.text[end:]
        starts, pieces, rest = self.starts[:keep], self.pieces[:keep], len(self.starts)
        for match in pattern_for(self.text).finditer(self.text, at):
            if (n := old.get(match.start())) is not None:
                rest = n
                break
            starts.append(match.start())
            pieces.append(self.bpe.piece(match[0].encode("utf-8", "surrogatepass")))
        self.starts = starts + [s + shift for s in self.starts[rest:]]
        self.pieces = pieces + self.pieces[rest:]
