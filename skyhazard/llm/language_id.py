"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its typical n-grams.  All filters share their
positions: a position holds one bit per language, so a lookup returns the languages that
contain an n-gram all at once.  Over a whole text the bits are counted per language,
the counts are corrected for each filter's false positives, and the highest one decides.

An n-gram is typical where it makes up a fair share of the language's text and isn't far
more common in another language, so stray passages in other languages do no harm.

Texts are judged whole, in lower case, with everything but letters as word borders.  Null
texts and texts without a letter are ``und`` with score 0, and so are all if nothing was
learned.  If no n-gram of a text is known, the language with the most training texts is
returned with score 0.  Rows without an id are judged too; repeated rows alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.batches import text_slices
from skyhazard.llm.shingles import mix

UNKNOWN = "und"
SIZES = (2, 3, 4, 5)
# Labelled texts for each language that n-grams are counted in, at most about.
TRAINING_ROWS = 10_000
# Languages at most; those with the most texts stay.
MOST_LANGUAGES = 512
# An n-gram is typical if it has this share of all of its size, and this part of its highest share anywhere.
LEAST_SHARE, LEAST_PART = 1e-4, 0.25
PROBES = 4
# Characters handled at once: keeps a worker's memory flat for texts of any length.
PART = 1 << 20
# Filter positions for each n-gram of the language that has most.
ROOM = 16

_U = np.uint64
# Bytes as they count: letters (and all beyond ASCII) as they are, others as a blank.
_LETTER = np.array([c if chr(c).isalpha() or c > 127 else 32 for c in range(256)], np.uint8)
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


class Filters(NamedTuple):
    """``table[position]`` holds one bit for each of ``languages``, in bytes."""

    languages: list[str]
    table: np.ndarray


def parts(texts: list[str | None]) -> Iterator[tuple[list[str], np.ndarray]]:
    """The texts in parts of about ``PART`` characters, cut between words, with each piece's text number."""
    pieces, owners, size = [], [], 0
    for k, text in enumerate(texts):
        text, start = text or "", 0
        while start < len(text):
            end = start + PART - size
            if end < len(text):
                blank = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1
                if not blank and pieces:
                    yield pieces, np.array(owners)
                    pieces, owners, size = [], [], 0
                    continue
                end = blank or end
            pieces.append(text[start:end])
            owners.append(k)
            size += len(pieces[-1])
            start = end
            if size >= PART or start < len(text):
                yield pieces, np.array(owners)
                pieces, owners, size = [], [], 0
    if pieces:
        yield pieces, np.array(owners)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of words and their borders, as numbers, and which text each comes from."""
    data = [t.encode() for t in pc.utf8_lower(pa.array(texts, pa.large_string())).to_pylist()]
    raw = _LETTER[np.frombuffer(b"  " + b" ".join(data) + b"      ", np.uint8)]
    # One blank between words.
    keep = np.append(True, (raw[1:] != 32) | (raw[:-1] != 32))
    ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)) + 1) + 1
    owner = np.searchsorted(ends, np.flatnonzero(keep), "right")
    raw = raw[keep].astype(_U)
    grams, owners, value = [], [], raw
    for k in range(1, max(SIZES)):
        value = (value[:-1] << _U(8)) | raw[k:]
        if k + 1 in SIZES:
            # Within one word and its borders.
            inner = np.ones(len(value), bool)
            for i in range(1, k):
                inner &= raw[i:len(value) + i] != 32
            inner &= (raw[:len(value)] != 32) | (raw[k:] != 32)
            grams.append(value[inner] | _U(k + 1) << _U(56))
            owners.append(owner[k - 1:len(value) + k - 1][inner])
    return np.concatenate(grams), np.minimum(np.concatenate(owners), max(len(data) - 1, 0))


def _positions(grams: np.ndarray, room: int) -> Iterator[np.ndarray]:
    h = mix(grams)
    step = (h >> _U(32)) | _U(1)
    for k in range(PROBES):
        yield ((h + _U(k) * step) & _U(room - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        langs = pc.dictionary_encode(b.column("lang"))
        code, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
        for pieces, owners in parts(b.column("text").to_pylist()):
            grams, piece = ngrams(pieces)
            lang = code[owners][piece]
            for c in np.unique(lang).tolist():
                found, n = np.unique(grams[lang == c], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([names[c]] * len(found), pa.string()), pa.array(found.view(np.int64)),
                                                  pa.array(n)], names=["lang", "gram", "n"])


def learn(labelled: DataFrame) -> Filters:
    """Filters from the texts of ``labelled(text, lang)``; rows without either teach nothing.

    Of a language with more than ``TRAINING_ROWS`` texts, about so many are taken by their hash.
    """
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect()}
    if not sizes:
        return Filters([], np.zeros((1, 1), np.uint8))
    shares = rows.sparkSession.createDataFrame([(k, TRAINING_ROWS / n) for k, n in sizes.items()], "lang string, taken double")
    some = (rows.join(F.broadcast(shares), "lang")
            .filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("taken") * 1_000_000).select("text", "lang"))
    counts = some.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    size = F.shiftrightunsigned("gram", 56).alias("size")
    totals = counts.groupBy("lang", size).agg(F.sum("n").alias("total"))
    # At most len(SIZES) / LEAST_SHARE n-grams per language are left.
    usual = (counts.select("*", size).join(F.broadcast(totals), ["lang", "size"])
             .select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).filter(F.col("share") >= LEAST_SHARE)).toPandas()
    best = usual.groupby("gram").share.transform("max")
    usual = usual[usual.share >= LEAST_PART * best]
    languages = list(sizes)
    room = 1 << int(np.ceil(np.log2(ROOM * max(usual.lang.value_counts().max(), 1) if len(usual) else 1)))
    table = np.zeros((room, -(-len(languages) // 8)), np.uint8)
    for k, name in enumerate(languages):
        for at in _positions(usual.gram[usual.lang == name].to_numpy(np.int64).view(_U), room):
            table[at, k // 8] |= np.uint8(1 << k % 8)
    return Filters(languages, table)


def _bits(masks: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How often each bit of the masks' bytes is set, per text."""
    return np.concatenate([np.bincount(owner * 256 + column, minlength=texts * 256).reshape(texts, 256) @ _BITS
                           for column in masks.T], 1)


def popcounts(filters: Filters, texts: list[str | None]) -> np.ndarray:
    """How many n-grams of each text each language contains, without the false positives to expect."""
    table, n = filters.table, len(filters.languages)
    counts, total = np.zeros((len(texts), table.shape[1] * 8)), np.zeros((len(texts), 1))
    for pieces, owners in parts(texts):
        grams, piece = ngrams(pieces)
        found = np.full((len(grams), table.shape[1]), 255, np.uint8)
        for at in _positions(grams, len(table)):
            found &= table[at]
        np.add.at(counts, owners, _bits(found, piece, len(pieces)))
        np.add.at(total, owners, np.bincount(piece, minlength=len(pieces))[:, None])
    filled = _bits(table, np.zeros(len(table), np.int64), 1)[0] / len(table)
    false = np.minimum(filled ** PROBES, 0.99)
    return np.maximum((counts - total * false) / (1 - false), 0)[:, :n]


def identify(docs: DataFrame, filters: Filters) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``docs(doc_id, text)``.

    The score is the winner's part of all languages' counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for b in text_slices(batches, "text"):
            texts = b.column("text")
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if len(names) > 1 and len(texts):
                counts = popcounts(shared.value, texts.to_pylist())
                best = np.where(known, counts.argmax(1), best)
                score = np.where(known, counts.max(1) / np.maximum(counts.sum(1), 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        judge, "doc_id long, lang_pred string, score double")
