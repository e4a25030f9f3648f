"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece of text there is exactly one token that its encoding
ends with.  An automaton over the vocabulary gives the tokens that end at each
position; the right one is the one whose neighbour, the last token of the
shorter prefix, would not have merged across the boundary.  Following these last
tokens back from the end gives the ids, in time linear in the piece's length.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import ahocorasick
import regex

#: How the byte-level pre-tokenizer cuts a text into pieces encoded one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How many encoded runs of each kind are remembered, and how long they may be.
#: Common words come early, so the first ones are the ones to keep.
REMEMBERED, LONGEST_REMEMBERED = 200_000, 40
#: A blank followed by more white space or nothing: not a place to cut.
BLANK_IN_RUN = re.compile(r" (?:\s|\Z)")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    characters from U+0100 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


AS_BYTE = byte_characters()


def raw_bytes(token: str) -> bytes:
    """The bytes of a token as vocabulary files write it."""
    return bytes(AS_BYTE[c] for c in token)


class BytePairDecoder:
    """Decodes ids with a vocabulary in the ``tokenizers`` JSON format; holds the
    bytes of each token and nothing that only encoding needs."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the JSON file's content."""
        self._read(json.loads(vocabulary))

    def _read(self, spec: dict) -> dict[bytes, int]:
        """Take over the tokens; returns the ids of all but special tokens."""
        ids = {raw_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: token for token, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


class BytePairCodec(BytePairDecoder):
    """Encodes and decodes with a vocabulary in the ``tokenizers`` JSON format.

    Equal to that library's byte-level BPE without added special tokens: special
    tokens written out in a text become their ids, as they do there.
    """

    def __init__(self, vocabulary: str):
        """``vocabulary``: the JSON file's content."""
        spec = json.loads(vocabulary)
        ids = self._read(spec)
        never = len(spec["model"]["merges"])
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for k, merge in enumerate(spec["model"]["merges"]):
            left, right = (raw_bytes(x) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.rank[pair] = k
            if whole not in self.made:
                self.made[whole], self.parts[whole] = k, pair
        self.never = never
        self.fits = lru_cache(1 << 16)(self._fits)
        self.tokens = ahocorasick.Automaton()
        for token, i in ids.items():
            if i not in self.parts or self._fits(*self.parts[i], self.made[i]):
                self.tokens.add_word(token.decode("latin-1"), (len(token), i))
        self.tokens.make_automaton()
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        #: Ids of pieces, and of runs that follow a blank.
        self.known_pieces: dict[str, tuple[int, ...]] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one edge of ``token`` while it was merged,
        each with the rank of the merge that ended it."""
        found, until = [], self.never
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            until, token = self.made[token], self.parts[token][side]

    def _fits(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded
        together, by merges of a rank under ``before``.

        A merge across the boundary happens if both its parts stood there at
        that time; of equal merges, the one further left comes first.
        """
        before = self.never if before is None else before
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.rank.get((a, b), self.never)
                if rank < before and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """The ids of one piece."""
        text = piece.encode().decode("latin-1")
        last, size, fits = [None] * len(text), [0] * len(text), self.fits
        for end, (length, token) in self.tokens.iter(text):
            if last[end] is None:
                if length > end:
                    last[end], size[end] = token, length
                else:
                    before = last[end - length]
                    if before is not None and fits(before, token):
                        last[end], size[end] = token, length
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at -= size[at]
        return tuple(reversed(ids))

    def _encode_run(self, run: str) -> list[int]:
        ids: list[int] = []
        pieces = self.pieces.findall(run)
        for piece in pieces:
            found = self.known_pieces.get(piece)
            if found is None:
                found = self.encode_piece(piece)
                if len(pieces) > 1:  # a run of one piece is remembered as a run
                    self._remember(self.known_pieces, piece, found)
            ids += found
        return ids

    @staticmethod
    def _remember(known: dict[str, tuple[int, ...]], run: str, ids: tuple[int, ...]) -> None:
        if len(known) < REMEMBERED and len(run) <= LONGEST_REMEMBERED:
            known[run] = ids

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text.

        A text is cut before each blank, where pieces always end unless white
        space follows the blank; most of the parts are known from before.
        """
        ids: list[int] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif BLANK_IN_RUN.search(part):
                ids += self._encode_run(part)
            elif part:
                first, *rest = part.split(" ")
                ids += self._encode_run(first)
                for run, found in zip(rest, map(self.known.get, rest)):
                    if found is None:
                        found = tuple(self._encode_run(" " + run))
                        self._remember(self.known, run, found)
                    ids += found
        return ids
