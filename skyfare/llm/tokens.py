"""Byte-pair encoding and decoding of whole texts in constant memory.

The encoder is a streaming transducer. Bytes to come can change a token only
through a chain of merges, each later in the merge list than the one before
and each starting on what that one took, so the merge list itself says how
many bytes ahead can matter (:func:`lookahead`). A word is merged in a buffer;
tokens that end further than that from the buffer's end are final and leave it.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfare.llm.shingles import mix

#: White space as in the Unicode property of that name.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: Contractions, then words, numbers and other signs with one leading space, then white space.
_WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Pieces of text whose tokens a task remembers, and characters of text that it cuts up at a time.
REMEMBERED_PIECES = 120_000
BATCH_CHARS = 500_000
#: Tokens decoded at a time.
DECODED_TOKENS = 1 << 16
#: Stands for the place in the merge list of pairs that never merge.
NEVER = 1 << 30


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Bytes after a token's end beyond which nothing can change that token."""
    reach: dict[str, int] = {}
    for left, right in merges:
        before = max(reach.get(right[:n], 0) for n in range(1, len(right) + 1))
        reach[left] = max(reach.get(left, 0), before + len(left))
    return max(reach.values(), default=0)


class Vocabulary:
    """Merges, tokens and special tokens of a byte-level BPE vocabulary, read from the text of its JSON file."""

    def __init__(self, text: str):
        self.text = text

    def __reduce__(self):
        return Vocabulary, (self.text,)

    @cached_property
    def _parts(self) -> tuple[dict[str, int], list[tuple[str, str]], dict[str, int]]:
        file = json.loads(self.text)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in file["model"]["merges"]]
        return file["model"]["vocab"], merges, {t["content"]: t["id"] for t in file["added_tokens"]}

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """Bytes of each token id."""
        letters, (tokens, _, special) = _byte_letters(), self._parts
        found = {i: bytes(letters[c] for c in t) for t, i in tokens.items()} | {i: t.encode() for t, i in special.items()}
        return [found.get(i, b"") for i in range(max(found, default=-1) + 1)]

    @cached_property
    def special(self) -> dict[str, int]:
        return self._parts[2]

    @cached_property
    def of_byte(self) -> np.ndarray:
        tokens = self._parts[0]
        return np.array([tokens[c] for c, _ in sorted(_byte_letters().items(), key=lambda x: x[1])], np.int64)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.uint64]]]:
        """Token that each merge makes, and hash tables from pairs of tokens to their place in the merge list.

        Pairs that find their slot taken go to the next table.
        """
        tokens, merges, _ = self._parts
        pairs = np.array([(tokens[a] << 32) | tokens[b] for a, b in merges] or [-1], np.int64)
        places, tables = np.arange(len(pairs), dtype=np.int32), []
        while len(pairs):
            factor = mix(np.array([len(tables) + 1], np.uint64))[0] | np.uint64(1)
            slots = (pairs.view(np.uint64) * factor) >> np.uint64(46)
            keys, values = np.full(1 << 18, -1, np.int64), np.zeros(1 << 18, np.int32)
            keys[slots], values[slots] = pairs, places
            tables.append((keys, values, factor))
            left = keys[slots] != pairs
            pairs, places = pairs[left], places[left]
        return np.array([tokens[a + b] for a, b in merges] or [0], np.int64), tables

    def _places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the merge list of pairs of tokens, or NEVER."""
        pairs = (left << 32) | right
        found = np.full(len(pairs), NEVER, np.int64)
        for keys, values, factor in self._pairs[1]:
            slots = (pairs.view(np.uint64) * factor) >> np.uint64(46)
            np.copyto(found, values[slots], where=keys[slots] == pairs)
        return found

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed tokens of each word: the earliest merge of the list that fits, leftmost first, until none does.

        All words take one merge at a time together.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.full(len(ids), NEVER, np.int64)
        inner = np.flatnonzero(word[:-1] == word[1:])
        place[inner] = self._places(ids[inner], ids[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            first = np.minimum.reduceat((place << 32) | np.arange(len(ids)), starts)
            at = first & 0xFFFFFFFF
            goes_on = (first >> 32) < NEVER
            if not goes_on.all():
                stays = np.repeat(goes_on, np.diff(starts, append=len(ids)))
                done.append((word[~stays], ids[~stays]))
                at = (np.cumsum(stays) - 1)[at[goes_on]]
                ids, word, place = ids[stays], word[stays], place[stays]
            ids[at] = self._pairs[0][place[at]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))  # one token has gone from each word before
            ids, word, place = ids[kept], word[kept], place[kept]
            for i in (at - 1, at):
                i = i[(i >= 0) & (i + 1 < len(ids))]
                same = word[i] == word[i + 1]
                place[i] = NEVER
                place[i[same]] = self._places(ids[i[same]], ids[i[same] + 1])
            place[at[at == len(ids) - 1]] = NEVER
        order = np.argsort(np.concatenate([w for w, _ in done] or [word]), kind="stable")
        packed = np.concatenate([i for _, i in done] or [ids])[order].astype("<u4").tobytes()
        counts = np.bincount(np.concatenate([w for w, _ in done] or [word]), minlength=len(words))
        ends = 4 * np.cumsum(counts)
        return [packed[b - 4 * n : b] for b, n in zip(ends.tolist(), counts.tolist())]

    @cached_property
    def buffer_bytes(self) -> int:
        tokens, merges, _ = self._parts
        return 2 * (lookahead(merges) + max(map(len, tokens)))

    @cached_property
    def lookahead(self) -> int:
        return lookahead(self._parts[1])


#: What follows a space, or in a tuple what does not.
type Piece = str | tuple[str]


def _pieces(text: str) -> list[Piece]:
    """A text cut so that no word reaches over a cut: at single spaces, or into words where there are runs of them."""
    first, *rest = text.split(" ")
    return [(w,) for w in _WORD.findall(text)] if "" in rest else [(first,), *rest]


def _words(piece: Piece) -> list[str]:
    if isinstance(piece, tuple):
        return _WORD.findall(piece[0])
    if piece.isalpha():
        return [" " + piece]
    if piece[-1] in ",." and piece[:-1].isalpha():
        return [" " + piece[:-1], piece[-1]]
    return _WORD.findall(" " + piece)


class Encoder:
    """Texts to packed token ids, 4 little-endian bytes each."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[Piece, bytes] = {}
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or "(?!)")

    def _learn(self, pieces: set[Piece]) -> None:
        """Remember the packed tokens of pieces; forget the others first when there are too many."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = {p: _words(p) for p in pieces if p not in self.known}
        words = list({w for some in new.values() for w in some})
        data = [w.encode() for w in words]
        short = [w if len(w) <= self.vocabulary.buffer_bytes else b"" for w in data]
        packed = {w: ids or b"".join(self._stream(whole)) for w, whole, ids in zip(words, data, self.vocabulary.merge(short))}
        self.known.update((p, b"".join([packed[w] for w in some])) for p, some in new.items())

    def _stream(self, word: bytes) -> Iterator[bytes]:
        """Packed tokens of a long word, emitted as soon as they are final."""
        v, at = self.vocabulary, 0
        while len(word) - at > v.buffer_bytes:
            final = v.buffer_bytes - v.lookahead
            ids = np.frombuffer(v.merge([word[at : at + v.buffer_bytes]])[0], np.uint32)
            ends = np.cumsum([len(v.token_bytes[i]) for i in ids])
            n = int(np.searchsorted(ends, final, side="right"))
            yield ids[:n].tobytes()
            at += int(ends[n - 1])
        yield v.merge([word[at:]])[0]

    def _pack(self, pieces: Iterable[Piece]) -> bytes:
        return b"".join(map(self.known.__getitem__, pieces))

    def _plain(self, text: str) -> bytes:
        """A long text, cut into words as they are needed."""
        packed = []
        for some in batched(((m[0],) for m in _WORD.finditer(text)), BATCH_CHARS // 8):
            self._learn(set(some))
            packed.append(self._pack(some))
        return b"".join(packed)

    def _any(self, text: str) -> bytes:
        """A text that is long or names special tokens."""
        ids = [self.vocabulary.special[m[0]].to_bytes(4, "little") for m in self.special.finditer(text)]
        plain = map(self._plain, self.special.split(text))
        return b"".join(chain([next(plain)], *zip(ids, plain)))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; the words of many texts are merged together."""
        waiting: list[list[Piece] | str] = []
        size = 0
        for text in texts:
            text = text or ""
            if len(text) < BATCH_CHARS and not self.special.search(text):
                waiting.append(_pieces(text))
                size += len(text)
            else:
                waiting.append(text)
            if size >= BATCH_CHARS:
                yield from self._finish(waiting)
                waiting, size = [], 0
        yield from self._finish(waiting)

    def _finish(self, waiting: list[list[Piece] | str]) -> Iterator[bytes]:
        self._learn(set().union(*(pieces for pieces in waiting if isinstance(pieces, list))))
        plain = [self._pack(text) if isinstance(text, list) else text for text in waiting]
        return (self._any(p) if isinstance(p, str) else p for p in plain)


def decode_packed(packed: bytes, token_bytes: list[bytes]) -> str:
    """Text of packed token ids; bytes that are not UTF-8 become U+FFFD. Holds back only an unfinished character."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    ids = memoryview(packed).cast("I")
    pieces = [
        state.decode(b"".join(map(token_bytes.__getitem__, ids[at : at + DECODED_TOKENS])))
        for at in range(0, len(ids), DECODED_TOKENS)
    ]
    return "".join(pieces) + state.decode(b"", final=True)


@lru_cache(1)
def _parsed(text: str) -> Vocabulary:
    """One parsed vocabulary per worker process."""
    return Vocabulary(text)


def read_vocabulary(path: str) -> Vocabulary:
    """A vocabulary file of the tokenizers library: byte-level BPE, without normaliser or leading space."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of each text as a binary of little-endian unsigned 32-bit integers; null counts as empty.

    Special tokens written out in a text become their ids; none are added.
    """

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(_parsed(vocabulary.text))  # what it remembers goes with the task
        for texts in batches:
            yield pa.array(encoder.encode(t.as_py() for t in texts), pa.binary())

    # So marked, it runs once however many columns use its result.
    return encoded.asNondeterministic()(text)


def decode(packed: Column, vocabulary: Vocabulary) -> Column:
    """Text of token ids packed as by :func:`encode`, special tokens included; null gives empty text."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        token_bytes = _parsed(vocabulary.text).token_bytes
        return pa.array((decode_packed(i.as_py() or b"", token_bytes) for i in ids), pa.string())

    return decoded(packed)
