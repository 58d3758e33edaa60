"""Byte-level BPE tokenizers compiled to finite-state transducers that count tokens.

Two deterministic machines take the place of the tokenizer.

The first cuts text into pieces (words with their leading space, numbers, runs
of signs, white space).  It has eight states, so a stretch of text can be
summed up by the state in which it leaves each of the eight.  Such maps compose:
all stretches are mapped side by side, a parallel prefix scan over the maps
gives every stretch its first state, and a second pass marks the cuts.

The second reads a piece byte by byte and gives on each transition the number
of tokens by which the piece's encoding grows (it can shrink: a byte may join
two tokens).  The encoding of a prefix ends in the one token that may follow the
encoding of what lies before it, so a state has to keep only the tokens that
are still open: for each place where a longer token may have begun, its node in
the tree of tokens, the token before it, and the count there.  States are made
when a text first needs them and dropped when they are too many.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np

STRETCH = 256  # characters of a stretch of text with one state map
MAX_STATES = 400_000  # of the piece machine; beyond, it starts anew
MAX_PIECES = 500_000  # counts of pieces that are kept

# Kinds of characters.  White space is told apart by what follows it: the last
# character before a visible one stands alone or, if a plain space, joins it.
_LETTER, _NUMBER, _SIGN, _WHITE, _LAST_SPACE, _LAST_WHITE, _SHORT, _LONG = range(8)
# States: what the piece read so far may go on with.
_IN_LETTERS, _IN_NUMBER, _IN_SIGNS, _IN_WHITE, _AFTER_SPACE, _CLOSED, _ONE_MORE, _TWO_MORE = range(8)
# English endings that are pieces of their own after an apostrophe.
ONE_LETTER_ENDINGS = "stmd"
TWO_LETTER_ENDINGS = ("re", "ve", "ll")

_TEXT_START = 8  # added to the kind of a text's first character


def _split_tables() -> tuple[np.ndarray, np.ndarray]:
    """Next state and cut before the character, by kind (and text start) and state."""
    state, cut = np.zeros((16, 8), np.intp), np.ones((16, 8), bool)
    opens = {
        _LETTER: _IN_LETTERS, _NUMBER: _IN_NUMBER, _SIGN: _IN_SIGNS, _WHITE: _IN_WHITE,
        _LAST_SPACE: _AFTER_SPACE, _LAST_WHITE: _CLOSED, _SHORT: _ONE_MORE, _LONG: _TWO_MORE,
    }
    for kind, opened in opens.items():
        state[[kind, kind + _TEXT_START]] = opened
    for kind, inside in ((_LETTER, _IN_LETTERS), (_NUMBER, _IN_NUMBER), (_SIGN, _IN_SIGNS), (_SHORT, _IN_SIGNS), (_LONG, _IN_SIGNS)):
        for before in (inside, _AFTER_SPACE):
            state[kind, before], cut[kind, before] = inside, False
    cut[_WHITE, _IN_WHITE] = False
    state[_LETTER, _ONE_MORE], cut[_LETTER, _ONE_MORE] = _CLOSED, False
    state[_LETTER, _TWO_MORE], cut[_LETTER, _TWO_MORE] = _ONE_MORE, False
    return state, cut


_STATE, _CUT = _split_tables()


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, sign or white space, for every code point."""
    first = {"L": _LETTER, "N": _NUMBER}
    kinds = np.array([first.get(unicodedata.category(chr(c))[0], _SIGN) for c in range(0x110000)], np.uint8)
    white = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[white] = _WHITE
    return kinds


def piece_starts(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of texts that begin at ``starts`` (none of them empty)."""
    n = len(points)
    kinds = _kinds()[points]
    first = np.zeros(n + 1, bool)
    first[starts] = first[n] = True
    white = kinds == _WHITE
    last = white & ~(np.append(white[1:], True) | first[1:])
    kinds[last] = np.where(points[last] == 0x20, _LAST_SPACE, _LAST_WHITE)

    marks = np.flatnonzero(points == ord("'"))
    after = [np.where(marks + k < n, points[np.minimum(marks + k, n - 1)], 0) for k in (1, 2)]
    after[0] = np.where(first[marks + 1], 0, after[0])
    after[1] = np.where(first[np.minimum(marks + 2, n)], 0, after[1])
    kinds[marks[np.isin(after[0], [ord(c) for c in ONE_LETTER_ENDINGS])]] = _SHORT
    for a, b in TWO_LETTER_ENDINGS:
        kinds[marks[(after[0] == ord(a)) & (after[1] == ord(b))]] = _LONG
    kinds[starts] += _TEXT_START

    # One row for each place in a stretch, one column for each stretch.
    columns = np.full(-(-n // STRETCH) * STRETCH, _SIGN, np.uint8)
    columns[:n] = kinds
    columns = np.ascontiguousarray(columns.reshape(-1, STRETCH).T).astype(np.intp) * 8
    step, cut = _STATE.ravel(), _CUT.ravel()
    maps = np.tile(np.arange(8), (columns.shape[1], 1))
    for row in columns:
        maps = step[row[:, None] + maps]
    state = np.append(_CLOSED, composed(maps)[:-1, _CLOSED])
    cuts = np.empty(columns.shape, bool)
    for row, out in zip(columns, cuts, strict=True):
        at = row + state
        out[:] = cut[at]
        state = step[at]
    return np.flatnonzero(cuts.T.ravel()[:n])


def composed(maps: np.ndarray) -> np.ndarray:
    """For each row, the map of all rows up to it: a prefix scan in as many steps as the row count has binary digits."""
    reach = 1
    while reach < len(maps):
        maps = np.concatenate([maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach], axis=1)])
        reach *= 2
    return maps


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable ones for themselves, the rest from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


_ZERO = 128  # in a transition's lowest byte: no token gained
_LEVEL = 1 << 15  # in an open token's lowest bits: as many tokens as now


def _packed(node: int, before: int, count: int) -> int:
    """An open token: its node, the token before it, and the tokens before it less those now."""
    return node << 40 | before << 16 | count + _LEVEL


class TokenCounter(dict):
    """Token counts of pieces, from the piece machine of a tokenizer's merges.

    Its pickle holds the merges alone; a worker process compiles them once and
    keeps the states that its texts have needed.  Tokens are named by their
    nodes in the tree.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]], added: list[str]):
        super().__init__()
        self.merges, self.added = merges, added
        self._order = {pair: i for i, pair in enumerate(merges)}
        self._made = {a + b: (i, a, b) for i, (a, b) in enumerate(merges)}
        self._tree: dict[int, int] = {}
        self._token: list[bytes | None] = [None]
        alone = {bytes([b]) for b in range(256)}
        for token, (i, a, b) in self._made.items():
            if a in alone and b in alone and self._fit(a, b, i):
                alone.add(token)
        for token in alone:
            self._plant(token)
        self._inner = {edge >> 8 for edge in self._tree}
        self._restart()

    def __reduce__(self):
        return TokenCounter, (self.merges, self.added)

    def _plant(self, token: bytes) -> None:
        node = 0
        for byte in token:
            child = self._tree.setdefault(node << 8 | byte, len(self._token))
            if child == len(self._token):
                self._token.append(None)
            node = child
        self._token[node] = token

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The tokens that stand at one end of ``token`` while it is merged, each with the merge that ends it."""
        found, until = [], float("inf")
        while len(token) > 1:
            found.append((token, until))
            until, *parts = self._made[token]
            token = parts[side]
        return [*found, (token, until)]

    def _fit(self, left: bytes, right: bytes, until: float = float("inf")) -> bool:
        """Whether ``left right`` stays two tokens up to merge ``until``: none across their border comes before those inside them."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                merge = self._order.get((a, b))
                # Of equal merges the left one comes first.
                if merge is not None and merge < min(a_until, until) and merge <= b_until:
                    return False
        return True

    def _restart(self) -> None:
        start = (_packed(0, 0, 0),)
        self._states, self._known = [start], {start: 0}
        self._steps: dict[int, int] = {}
        self._fits: dict[int, bool] = {}

    def _step(self, state: int, byte: int) -> int:
        """The transition of ``state`` on ``byte``: the next state and, in its lowest byte, the tokens gained plus ``_ZERO``."""
        still_open, last, gained = [], 0, 0
        for entry in self._states[state]:
            node, before, count = entry >> 40, entry >> 16 & 0xFFFFFF, (entry & 0xFFFF) - _LEVEL
            child = self._tree.get(node << 8 | byte)
            if child is not None:
                if self._token[child] is not None and self._follows(before, child):
                    last, gained = child, count + 1
                if child in self._inner:
                    still_open.append((child, before, count))
        made = (*(_packed(node, before, count - gained) for node, before, count in still_open), _packed(0, last, 0))
        number = self._known.setdefault(made, len(self._states))
        if number == len(self._states):
            self._states.append(made)
        self._steps[state << 8 | byte] = step = number << 8 | gained + _ZERO
        return step

    def _follows(self, before: int, token: int) -> bool:
        if not before:
            return True
        pair = before << 24 | token
        fits = self._fits.get(pair)
        if fits is None:
            fits = self._fits[pair] = self._fit(self._token[before], self._token[token])
        return fits

    def __missing__(self, piece: bytes) -> int:
        if len(self._states) > MAX_STATES:
            self._restart()
        if len(self) >= MAX_PIECES:
            self.clear()
        state, total, steps = 0, 0, self._steps
        for byte in piece:
            step = steps.get(state << 8 | byte) or self._step(state, byte)
            state = step >> 8
            total += step & 0xFF
        self[piece] = total = total - _ZERO * len(piece)
        return total

    def count(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        """Tokens of each of the texts that lie one after the other in ``data``, up to ``ends``."""
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        if not data:
            return np.zeros(len(ends), np.int64)
        whole = np.frombuffer(data, np.uint8)
        lead = np.flatnonzero((whole & 0xC0) != 0x80)
        points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        filled = begins[begins < ends]
        cuts = lead[piece_starts(points, np.searchsorted(lead, filled))]
        at = cuts.tolist()
        tokens = np.zeros(len(at) + 1, np.int64)
        np.cumsum([self[data[a:b]] for a, b in zip(at, [*at[1:], len(data)], strict=True)], out=tokens[1:])
        return tokens[np.searchsorted(cuts, ends)] - tokens[np.searchsorted(cuts, begins)]


def load_counter(path: str) -> TokenCounter:
    """The token counter of a byte-level BPE tokenizer in a ``.json`` file; other kinds raise ``ValueError``."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    model, split = described["model"], described["pre_tokenizer"] or {}
    plain = (
        model["type"] == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not described["normalizer"]
        and not model.get("ignore_merges")
        and not model.get("dropout")
    )
    if not plain:
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    letters = _byte_letters()
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
    merges = [(bytes(letters[c] for c in a), bytes(letters[c] for c in b)) for a, b in pairs]
    return TokenCounter(merges, [token["content"] for token in described["added_tokens"]])
