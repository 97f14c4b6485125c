"""Byte-pair encoding as a streaming transducer, and an incremental decoder.

Merges never cross a word, so text is consumed word by word.  Inside a word a
token is final once enough of the following bytes are known: the merge list
has a *sufficient lookahead*, a number of bytes after which no later byte can
move a token boundary (``sufficient_lookahead``).  A word longer than a window
is therefore encoded window by window, emitting the settled tokens and
restarting at the last settled boundary, with memory bounded by the window
however long the word is.  Short words are merged together, one numpy pass per
merge round, and remembered in a cache of bounded size.

The vocabulary file is the JSON format of the ``tokenizers`` library; results
equal that library's ``encode(text, add_special_tokens=False)`` for vocabularies
with a word-splitting pattern, byte-level alphabet and end-of-word suffix.
Only code points that this Python's Unicode tables leave unassigned may be
split differently.
"""

from __future__ import annotations

import codecs
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.batches import text_slices

# Most words remembered by one encoder; the cache is emptied when it is full.
CACHE_WORDS = 300_000
# Words up to this many bytes are merged together; longer ones are streamed.
SHORT_WORD = 256
_NONE = np.iinfo(np.int32).max


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], width: dict[int, int]) -> int:
    """Bytes after which the tokens before them can no longer change.

    ``merges`` are (left, right, product) in order of priority, ``width`` the
    bytes of each token.  Let two texts share a prefix and differ after it.
    Their tokens can differ left of the end of the prefix only through a chain
    of merges of falling priority, each taking the token just left of what
    already differs, whose right part begins with the token taken before.
    The longest such chain, in bytes, bounds how far a difference reaches.
    """
    first_part = {product: left for left, _, product in merges}
    reach: dict[int, int] = {}
    longest = 0
    for left, right, _ in reversed(merges):
        n = width[left] + reach.get(left, 0)
        longest = max(longest, n)
        t: int | None = right
        while t is not None:
            if reach.get(t, 0) < n:
                reach[t] = n
            t = first_part.get(t)
    return longest


class Encoder:
    """Encodes text with one vocabulary; built once per Python worker."""

    def __init__(self, spec: bytes | str, cache_words: int = CACHE_WORDS):
        d = json.loads(spec)
        model = d["model"]
        vocab: dict[str, int] = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        chars = byte_alphabet()
        self.inner = np.array([vocab[c] for c in chars], np.int64)
        self.final = np.array([vocab[c + end] for c in chars], np.int64)
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in
                  (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
        _check_proper(merges, {*self.inner.tolist(), *self.final.tolist()})
        width = {int(i): 1 for i in (*self.inner, *self.final)}
        for a, b, ab in merges:
            width[ab] = width[a] + width[b]
        self.width = width
        self.lookahead = sufficient_lookahead(merges, width)
        self.window = max(2 * self.lookahead, self.lookahead + 2 * max(width.values()), 1024)
        self.rank = {(a, b): (r, ab) for r, (a, b, ab) in enumerate(merges)}
        key = np.array([a << 32 | b for a, b, _ in merges], np.int64)
        order = np.argsort(key)
        self.keys = np.append(key[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order.astype(np.int32), _NONE)
        self.products = np.append(np.array([ab for _, _, ab in merges], np.int64), -1)
        # Ranks of all pairs of single bytes, the second plain (0 to 255) or at a word's end.
        seconds = np.concatenate([self.inner, self.final])
        self.byte_ranks = self._ranks_of(np.repeat(self.inner, 512), np.tile(seconds, 256))
        added = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.added = {t: np.uint32(i).tobytes() for t, i in added.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        pattern = _split_pattern(d)
        self.either = regex.compile(pattern + "| ")
        self.simple = pattern == _SIMPLE
        self.cache: dict[str, bytes] = {}
        self.cache_words = cache_words

    def encode_bytes(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each whole text as little-endian unsigned 32-bit integers; null is empty."""
        split = [_chunks(t) if t else [] for t in texts]
        out = []
        for part in _portions(split, self.cache_words):
            if len(self.cache) > self.cache_words:
                self.cache.clear()
            known = self.cache
            new = {c for words in part for c in words if c not in known}
            if new:
                self._learn(list(new))
            get = known.__getitem__
            out += [b"".join(map(get, words)) for words in part]
        return _joined(out, split, self.cache_words)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks of text without white space and remember their ids."""
        if self.specials:
            odd = [c for c in chunks if "<|" in c and self.specials.search(c)]
            for c in odd:
                self.cache[c] = b"".join(self.added.get(p) or self._encode([p])[0]
                                         for p in self.specials.split(c) if p)
            if odd:
                chunks = [c for c in chunks if c not in self.cache]
        if chunks:
            self.cache.update(zip(chunks, self._encode(chunks)))

    def _encode(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk: all are split into words and merged in one go."""
        text = normalize(" ".join(chunks))
        data = text.encode()
        if "'" in text or not self.simple:
            found = self.either.findall(text)
            blank = np.fromiter((w == " " for w in found), bool, len(found))
            size = np.fromiter((len(w.encode()) for w in found), np.int64, len(found))
        else:
            point = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            kind = _kinds()[point]
            new = np.ones(len(point), bool)
            new[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
            first = np.flatnonzero(new)
            width = 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF).astype(np.int64)
            size, blank = np.add.reduceat(width, first), kind[first] == _BLANK
        of_chunk = np.cumsum(blank)[~blank]
        flat = np.frombuffer(data, np.uint8)[np.repeat(~blank, size)]
        ids, at = self._merge_all(flat, size[~blank])
        edge = 4 * at[np.searchsorted(of_chunk, np.arange(len(chunks) + 1))]
        raw = ids.astype("<u4").tobytes()
        return [raw[a:b] for a, b in zip(edge[:-1].tolist(), edge[1:].tolist())]

    def _merge_all(self, flat: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word's ids begin (and the end).

        ``flat`` holds the words' bytes, ``size`` the bytes of each (at least one).
        """
        end = np.cumsum(size)
        done_sym, done_word = [], []
        word = np.repeat(np.arange(len(size)), size)
        long = np.flatnonzero(size > SHORT_WORD)
        for k in long.tolist():
            ids = np.fromiter(self.stream(flat[end[k] - size[k]:end[k]].tobytes()), np.int64)
            done_sym.append(ids)
            done_word.append(np.full(len(ids), k))
        last = np.zeros(len(flat), bool)
        last[end - 1] = True
        sym = np.where(last, self.final[flat], self.inner[flat])
        rank = np.full(len(flat), _NONE, np.int32)
        if len(flat) > 1:
            second = flat[1:] + np.where(last[1:], 256, 0)
            rank[:-1] = self.byte_ranks[flat[:-1].astype(np.int64) * 512 + second]
        rank[last] = _NONE
        if len(long):
            keep = (size <= SHORT_WORD)[word]
            sym, word, rank = sym[keep], word[keep], rank[keep]
        while len(sym):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(sym))))
            live = best < _NONE
            if not live.all():
                done_sym.append(sym[~live])
                done_word.append(word[~live])
                sym, word, rank, best = sym[live], word[live], rank[live], best[live]
                if not len(sym):
                    break
            hit = np.flatnonzero(rank == best)
            # Of overlapping equal pairs (as in "aaa") the left one merges.
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-9) != 1, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            sym[hit] = self.products[rank[hit]]
            keep = np.ones(len(sym), bool)
            keep[hit + 1] = False
            hit -= np.arange(len(hit))
            sym, word, rank = sym[keep], word[keep], rank[keep]
            # Only the pairs beside a merged token have changed.
            for i in (hit, hit[hit > 0] - 1):
                j = np.minimum(i + 1, len(sym) - 1)
                rank[i] = np.where((word[i] == word[j]) & (i < j), self._ranks_of(sym[i], sym[j]), _NONE)
        if not done_sym:
            return np.zeros(0, np.int64), np.zeros(len(size) + 1, np.int64)
        word = np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        starts = np.append(0, np.cumsum(np.bincount(word, minlength=len(size))))
        return np.concatenate(done_sym)[order], starts

    def stream(self, word: bytes) -> Iterator[int]:
        """Token ids of one word, each emitted once it can no longer change."""
        at = 0
        while len(word) - at > self.window:
            settled = at + self.window - self.lookahead
            for t in self._merge(self.inner[np.frombuffer(word, np.uint8, self.window, at)].tolist()):
                if at + self.width[t] > settled:
                    break
                at += self.width[t]
                yield t
        tail = np.frombuffer(word, np.uint8, len(word) - at, at)
        yield from self._merge([*self.inner[tail[:-1]].tolist(), int(self.final[tail[-1]])])

    def _merge(self, sym: list[int]) -> list[int]:
        """Merge one window, best pair first, over a linked list of symbols."""
        n = len(sym)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = self.rank
        heap = [(*rank[p][:1], i, *p) for i, p in enumerate(zip(sym, sym[1:])) if p in rank]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if sym[i] != a or j >= n or sym[j] != b:
                continue
            sym[i], sym[j], after[i] = rank[a, b][1], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (p := (sym[i], sym[after[i]])) in rank:
                    heapq.heappush(heap, (rank[p][0], i, *p))
            if (h := before[i]) >= 0 and (p := (sym[h], sym[i])) in rank:
                heapq.heappush(heap, (rank[p][0], h, *p))
        return [s for s in sym if s >= 0]


class Decoder:
    """Turns ids into text piece by piece.

    ``library_text`` joins the vocabulary's own strings with a blank, as the
    ``tokenizers`` library does for a vocabulary without a decoder section.
    ``text`` restores readable text: bytes pass through a UTF-8 state machine
    that holds an unfinished character back until its last byte arrives, and an
    end-of-word suffix becomes a blank.
    """

    def __init__(self, spec: bytes | str):
        d = json.loads(spec)
        end = d["model"].get("end_of_word_suffix") or ""
        added = {t["id"]: t["content"] for t in d["added_tokens"]}
        strings = {i: t for t, i in d["model"]["vocab"].items()} | added
        self.strings = [strings.get(i, "").encode() for i in range(max(strings) + 1)]
        byte = {c: b for b, c in enumerate(byte_alphabet())}
        self.bytes = [b""] * len(self.strings)
        for i, t in strings.items():
            if i in added:
                self.bytes[i] = t.encode()
            elif end and t.endswith(end) and t != end:
                self.bytes[i] = bytes(byte[c] for c in t[:-len(end)]) + b" "
            else:
                self.bytes[i] = bytes(byte[c] for c in t)

    def library_text(self, ids: np.ndarray, piece: int = 1 << 16) -> Iterator[bytes]:
        """The library's decoded text in UTF-8, in pieces of at most ``piece`` tokens."""
        get = self.strings.__getitem__
        for k in range(0, len(ids), piece):
            yield (b" " if k else b"") + b" ".join(map(get, ids[k:k + piece].tolist()))

    def text(self, pieces: Iterable[Iterable[int]]) -> Iterator[str]:
        """Readable text of a stream of id batches; malformed bytes become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in pieces:
            yield machine.decode(b"".join(map(self.bytes.__getitem__, ids)))
        yield machine.decode(b"", True)


# The usual pattern of word-end vocabularies.  Without an apostrophe it gives runs of
# letters, single digits and runs of other characters, which numpy finds much faster.
_SIMPLE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_OTHER, _LETTER, _DIGIT, _BLANK = range(4)
_KINDS: list[np.ndarray] = []


def _kinds() -> np.ndarray:
    """For each code point: letter, digit, blank or other (built once per worker)."""
    if not _KINDS:
        kind = np.zeros(0x110000, np.uint8)
        of = {"L": _LETTER, "N": _DIGIT}
        kind[:] = [of.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)]
        kind[ord(" ")] = _BLANK
        _KINDS.append(kind)
    return _KINDS[0]


def normalize(text: str) -> str:
    """Canonical composition, then each character's own lower case."""
    if text.isascii():
        return text.lower()
    # Python lowers a final capital sigma by its context; character by character it is a plain one.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


# Separators that Python's split() takes for white space and \s does not.
_NOT_BLANK = regex.compile("[\x1c-\x1f]")


def _chunks(text: str) -> list[str]:
    return regex.split(r"\s+", text) if _NOT_BLANK.search(text) else text.split()


def _portions(split: list[list[str]], most: int) -> Iterator[list[list[str]]]:
    """Lists of chunks grouped so that one group holds about ``most`` chunks at most.

    A text with more chunks than that is itself handed out in slices.
    """
    group: list[list[str]] = []
    n = 0
    for words in split:
        for k in range(0, max(len(words), 1), most):
            part = words if len(words) <= most else words[k:k + most]
            if group and n + len(part) > most:
                yield group
                group, n = [], 0
            group.append(part)
            n += len(part)
    if group:
        yield group


def _joined(parts: list[bytes], split: list[list[str]], most: int) -> list[bytes]:
    """One result per text again, where long texts were handed out in slices."""
    if len(parts) == len(split):
        return parts
    rest = iter(parts)
    return [b"".join(next(rest) for _ in range(0, max(len(w), 1), most)) for w in split]


def _check_proper(merges: list[tuple[int, int, int]], known: set[int]) -> None:
    for a, b, ab in merges:
        if a not in known or b not in known or ab in known:
            raise ValueError("merges must build each token once, from tokens built before it")
        known.add(ab)


def _split_pattern(d: dict) -> str:
    """The word pattern of the vocabulary's Split step (what it matches is kept)."""
    pre = d["pre_tokenizer"]
    for step in pre.get("pretokenizers", [pre]):
        if step["type"] == "Split" and step.get("invert"):
            return step["pattern"]["Regex"]
    raise ValueError("the vocabulary has no word-splitting pattern")


def _round_trip(batches: Iterator[pa.RecordBatch], spec: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(spec.value)
    decoder = Decoder(spec.value)
    for b in text_slices(batches, "text"):
        ids = encoder.encode_bytes(b.column("text").to_pylist())
        text = [b"".join(decoder.library_text(np.frombuffer(x, "<u4"))) for x in ids]
        yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(ids, pa.binary()), pa.array(text, pa.binary())],
                                         names=["id", "ids", "decoded"])


def encode_and_decode(docs: DataFrame, spec: Broadcast, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Per row: id, ``ids`` (little-endian unsigned 32-bit) and ``decoded``, their text in UTF-8.

    ``spec`` is the broadcast vocabulary file.  A null or empty text has no ids
    and decodes to an empty text.
    """
    narrow = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return (narrow.mapInArrow(partial(_round_trip, spec=spec), "id long, ids binary, decoded binary")
            .withColumnRenamed("id", id_column))


_ENCODERS: dict[int, Encoder] = {}


def shared_encoder(spec: bytes) -> Encoder:
    """This worker's encoder for a vocabulary, built on first use."""
    k = hash(spec)
    if k not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[k] = Encoder(spec)
    return _ENCODERS[k]
