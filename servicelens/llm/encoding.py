"""Fast exact encoding of many texts with tokenizers that never merge across a space between visible characters.

The ids of a text are then the ids of its space-separated parts in a row.  Arrow splits the texts and numbers their
different parts, each new part is encoded once and remembered, and the ids are put together with numpy.  Texts with
other white space next to a space, or with names of special tokens, are cut into fewer or no parts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters that some definition counts as white space or that are invisible: a text isn't split next to them.
_UNCLEAR = frozenset(map(chr, [*range(0x21), *range(0x7F, 0xA1), 0xAD, 0x1680, 0x180E, *range(0x2000, 0x2010),
                               *range(0x2028, 0x2030), *range(0x205F, 0x2070), 0x2581, 0x3000, 0xFEFF]))
_CLEAR = "[^" + re.escape("".join(sorted(_UNCLEAR))) + "]"
_BOUNDARY = re.compile(f"(?<={_CLEAR}) (?={_CLEAR})")
# Parts of these characters alone are split at each change between their kinds.
_LETTERS, _DIGITS = "A-Za-zÀ-ÖØ-öø-ÿ", "0-9"
_MARKS = re.escape("".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) != "'"))
_PLAIN = re.compile(rf"[{_LETTERS}{_DIGITS}{_MARKS}]+(?:\n[{_LETTERS}{_DIGITS}{_MARKS}]+)*")
_RUNS = re.compile(rf" ?(?:[{_LETTERS}]+|[{_DIGITS}]+|[{_MARKS}]+)|\n|\0")
_SLICE = 4 << 20  # bytes of text encoded at once


def _byte_letters() -> np.ndarray:
    """The character that stands for each byte in byte-level vocabularies: itself if it is visible."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters = np.arange(256, dtype="<u2")
    letters[[b for b in range(256) if b not in visible]] = 256 + np.arange(256 - len(visible))
    return letters


class SplitTexts:
    """Texts, none null, with their space-separated parts as numbers in a list of the different ones."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts, " ")
        numbered = split.flatten().dictionary_encode()
        self.texts, self.counts = texts, pc.list_value_length(split).to_numpy()
        self.parts, self.codes = numbered.dictionary.to_pylist(), numbered.indices.to_numpy()
        # Whether a text may be cut at the spaces around a part.
        self.clear = np.fromiter((bool(p) and p[0] not in _UNCLEAR and p[-1] not in _UNCLEAR for p in self.parts), bool,
                                 len(self.parts))


class PartEncoder:
    """Remembers the ids of about ``remembered`` parts; subclasses encode pieces of text that it doesn't know."""

    def __init__(self, remembered: int):
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(0, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``pieces`` in a row, and how many each has."""
        raise NotImplementedError

    def _whole(self, texts: pa.Array) -> np.ndarray:
        """Which texts must not be cut."""
        return np.zeros(len(texts), dtype=bool)

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each piece are remembered; new ones are encoded first."""
        new = [p for p in dict.fromkeys(pieces) if p not in self._known]
        if new:
            ids, sizes = self._encode_pieces(new)
            self._known.update(zip(new, range(len(self._ends) - 1, len(self._ends) - 1 + len(new))))
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, ids])
        return np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))

    def _gathered(self, places: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """The ids of texts with ``counts`` pieces each."""
        first, sizes = self._ends[places], np.diff(self._ends)[places]
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return np.split(ids, np.concatenate([[0], ends])[np.cumsum(counts)[:-1]])

    def encode_split(self, split: SplitTexts, lead: str) -> list[np.ndarray]:
        """The ids of ``lead`` and each text."""
        if len(self._known) > self.remembered:
            self._forget()
        texts, counts, parts, codes = split.texts, split.counts, split.parts, split.codes
        starts = np.cumsum(counts) - counts
        whole = self._whole(texts)
        simple = np.logical_and.reduceat(split.clear[codes], starts) & ~whole
        inner = np.repeat(simple, counts)
        heads = inner & (np.bincount(starts, minlength=len(codes)) > 0)
        used = np.flatnonzero(np.bincount(codes[inner & ~heads], minlength=len(parts)))
        places = np.zeros(len(parts), dtype=np.int64)
        places[used] = self._places([" " + parts[i] for i in used.tolist()])
        at = places[codes]
        at[heads] = self._places([lead + parts[i] for i in codes[heads].tolist()])
        out: list = [None] * len(texts)
        for i, ids in zip(np.flatnonzero(simple).tolist(), self._gathered(at[inner], counts[simple])):
            out[i] = ids
        for i in np.flatnonzero(~simple).tolist():
            text = texts[i].as_py()
            first, *rest = [text] if whole[i] else _BOUNDARY.split(text)
            at = self._places([lead + first, *(" " + p for p in rest)]) if text else np.zeros(0, dtype=np.int64)
            out[i] = self._gathered(at, np.array([len(at)]))[0]
        return out

    def encode(self, texts: pa.Array, lead: str = "") -> Iterator[np.ndarray]:
        """The ids of ``lead`` and each text, without special tokens around them; none for a null or empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        lo = 0
        while lo < len(texts):
            hi = max(int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + _SLICE, side="right")), lo + 1)
            yield from self.encode_split(SplitTexts(texts.slice(lo, hi - lo)), lead)
            lo = hi


class TextEncoder(PartEncoder):
    """Byte-level BPE by a JSON definition of the ``tokenizers`` library.

    The name of a special token in a text gives that token, as the library does it, or with ``plain`` the ids of its
    characters.
    """

    def __init__(self, definition: str, plain: bool = False, remembered: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        from tokenizers import Tokenizer

        super().__init__(remembered)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The vocabulary's merges alone, for pieces that are split already.  The letters of two bytes that UTF-8 never
        # uses stand between pieces; nothing merges with them.
        self.merges = Tokenizer(self.tokenizer.model)
        self.letters = _byte_letters()
        self.letters[[0, 1]] = 0xC0, 0xC1
        self.between = [self.tokenizer.token_to_id(chr(c)) for c in (0xC0, 0xC1)]

    def _whole(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), dtype=bool)
        for name in self.special:
            found |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        return found

    def _encode_plain(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for i in range(0, len(pieces), 2000):
            runs = ["\1".join(_RUNS.findall("\0".join(pieces[j:j + 200]) + "\0"))
                    for j in range(i, min(i + 2000, len(pieces)), 200)]
            lines = [self.letters[np.frombuffer(r.encode(), dtype=np.uint8)].tobytes().decode("utf-16-le") for r in runs]
            found += [np.array(e.ids, dtype=np.uint32) for e in self.merges.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate(found)
        ids = ids[ids != self.between[1]]
        ends = np.flatnonzero(ids == self.between[0])
        return ids[ids != self.between[0]], np.diff(ends, prepend=-1) - 1

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = [bool(_PLAIN.fullmatch(p, p[:1] == " ")) for p in pieces]
        everything = "\0".join(pieces)
        for name in self.special:
            if name in everything:
                plain = [x and name not in p for x, p in zip(plain, pieces)]
        others = [p for p, x in zip(pieces, plain) if not x]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        ids = np.array([i for e in found for i in e], dtype=np.uint32)
        sizes = np.array([len(e) for e in found], dtype=np.int64)
        if len(others) == len(pieces):
            return ids, sizes
        plain = np.array(plain)
        own, own_sizes = self._encode_plain([p for p, x in zip(pieces, plain) if x])
        both = np.zeros(len(pieces), dtype=np.int64)
        both[plain], both[~plain] = own_sizes, sizes
        merged, kinds = np.zeros(both.sum(), dtype=np.uint32), np.repeat(plain, both)
        merged[kinds], merged[~kinds] = own, ids
        return merged, both


    def token_bytes(self) -> list[bytes]:
        """What each id stands for."""
        byte_of = {chr(c): b for b, c in enumerate(_byte_letters().tolist())}
        found = [b""] * self.vocabulary_size
        for token, i in self.tokenizer.get_vocab().items():
            found[i] = bytes(map(byte_of.__getitem__, token)) if set(token) <= byte_of.keys() else token.encode()
        return found


class PieceEncoder(PartEncoder):
    """A model of the ``sentencepiece`` library that puts a space before each text; encode with a space as lead."""

    def __init__(self, model: bytes, remembered: int = 800_000):
        from sentencepiece import SentencePieceProcessor

        super().__init__(remembered)
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.vocabulary_size = self.pieces.get_piece_size()

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.pieces.encode([p[1:] for p in pieces], num_threads=1)
        return (np.fromiter((i for ids in found for i in ids), np.uint32),
                np.fromiter(map(len, found), np.int64, len(found)))

    def token_bytes(self) -> list[bytes]:
        """What each id stands for."""
        model = self.pieces
        return [bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("\u2581", " ").encode()
                for i, piece in enumerate(map(model.id_to_piece, range(self.vocabulary_size)))]


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of this process for a tokenizer's JSON definition."""
    return TextEncoder(definition)


def tokenizer_definition(path: str) -> str:
    """Content of a tokenizer's JSON file, to send to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()
