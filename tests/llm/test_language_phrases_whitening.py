"""Language identification, collocations and whitening, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyhazard.llm import collocations, language_id, whitening

ODD = "doc_id long, text string, lang string, n long, id string, gram string"
SYLLABLES = {"aa": ["ka", "lo", "min", "tu"], "bb": ["schr", "ei", "ung", "wo"], "cc": ["ção", "nh", "ei", "ra"]}


def made_texts(rows, seed=1):
    rng = random.Random(seed)
    for k in range(rows):
        lang = rng.choice([*SYLLABLES, "aa"])
        yield k, " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(8, 60))), lang


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame([(*r, 1, "x", "y") for r in made_texts(400)], ODD)


def test_languages_of_new_texts_are_found(spark, labelled):
    filters = language_id.learn(labelled)
    new = spark.createDataFrame([(*r, 1, "x", "y") for r in made_texts(200, seed=2)], ODD)
    both = language_id.identify(new, filters).join(new, "doc_id")
    assert both.filter("lang = lang_pred AND score > 0.4").count() == 200


def test_odd_texts_have_a_defined_language(spark, labelled):
    filters = language_id.learn(labelled)
    long = " ".join(["schreiung"] * 300_000) + "ç" * 3_000_000
    rows = [(0, None), (1, ""), (2, "123 ... \n"), (3, "漢字"), (4, long), (5, "wowo ung"), (5, "wowo ung"), (None, "ção")]
    odd = spark.createDataFrame([(k, t, None, 1, "x", "y") for k, t in rows], ODD)
    got = sorted(((r.doc_id, r.lang_pred, r.score > 0) for r in language_id.identify(odd, filters).collect()), key=str)
    assert got == [(0, "und", False), (1, "und", False), (2, "und", False), (3, "aa", False), (4, "bb", True),
                   (5, "bb", True), (5, "bb", True), (None, "cc", True)]
    nothing = language_id.learn(labelled.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language_id.identify(odd, nothing).collect()} == {"und"}
    assert language_id.identify(odd.limit(0), filters).count() == 0


def test_a_lookup_returns_every_language_with_the_ngram(spark, labelled, monkeypatch):
    filters = language_id.learn(labelled)
    counts = dict(zip(filters.languages, language_id.popcounts(filters, ["ei " * 10])[0]))
    assert counts["bb"] > 5 and counts["cc"] > 5 and counts["aa"] < 1
    texts = [t for _, t, _ in made_texts(30)] + [None, "", "a" * 999]
    whole = language_id.popcounts(filters, texts)
    monkeypatch.setattr(language_id, "PART", 64)
    assert np.allclose(language_id.popcounts(filters, texts)[:31], whole[:31])


def best_phrases(rows, least, most=2000):
    """Counts every phrase in plain Python."""
    n, f = Counter(), defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(w)
            for k in range(1, 5):
                f[lang or "und"].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    for lang, c in f.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in found.items():
            for part in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                held[part] = max(held[part], a)
        scored = []
        for p, a in found.items():
            if 100 * held[p] < 80 * a:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n[lang], -score


@pytest.fixture(scope="module")
def chatter(spark):
    """Few words in many orders, so that phrases of all lengths repeat; odd rows among them."""
    rng = random.Random(7)
    words = ["The", "the", "sea", "Ölwind", "of", "a\x00b", "#", "calm"]
    marks = [" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b"]
    rows = [("".join(w + rng.choice(marks) for w in rng.choices(words, range(1, 9), k=rng.randrange(60))), rng.choice(["en", "de", "", None]))
            for _ in range(1500)]
    rows += [(None, "en"), ("", None), ("...", "xx"), *[("of the calm sea", "en")] * 40, ("long " * 900_000, "en")]
    return spark.createDataFrame([(k, *r, 1, "x", "y") for k, r in enumerate(rows)], ODD).repartition(5)


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_brute_force(spark, chatter, monkeypatch, small):
    if small:  # few ranks, a small bitmap and tiles, and frequent handing on
        for name, value in {"RANKED": 5, "BITMAP": 1 << 7, "DENSE": 4, "TILE": 2, "GATHERED": 50}.items():
            monkeypatch.setattr(collocations, name, value)
    got = [tuple(r) for r in collocations.collocations(chatter, most=90).collect()]
    want = sorted(best_phrases([(r.text, (r.lang if r.lang != "" else "")) for r in chatter.collect() if r.lang != ""]
                               , collocations.LEAST_COUNT, 90))
    assert len(want) > 150 and sorted(r for r in got if r[0] != "") == want
    assert {r[0] for r in got} == {"en", "de", "", "und"}


def test_no_rows_give_no_phrases(chatter):
    assert collocations.collocations(chatter.limit(0)).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int, x string, size int"


def test_whitening_equals_a_plain_eigensolver(spark):
    rng = np.random.default_rng(5)
    made = (rng.standard_normal((300, 12)) @ np.diag([3, 2, 1.5, 1.2, *[0.5] * 8])).astype(np.float32)
    rows = [(k, [float(v) for v in x], 0, "", 1) for k, x in enumerate(made)]
    rows += [(1000 + k, rows[0][1], 0, "", 1) for k in range(50)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11, [float("inf")] + [0.0] * 11]
    df = spark.createDataFrame(rows + [(2000 + k, v, 0, "", 1) for k, v in enumerate(odd)], VECTORS)
    got = whitening.whiten(df).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(0)
    e, v = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, v = e[::-1][:4], v[:, ::-1][:, :4]
    assert len(got) == 4 * len(rows) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    white = got.whitened.to_numpy().reshape(-1, 4)
    want = (x - s / n) @ v / np.sqrt(e)
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-9) and np.allclose(white * np.sign(white[0] * want[0]), want, atol=1e-9)
    assert got.deviation.to_numpy().reshape(-1, 4)[:, 0].tolist() == ((n * x - s) ** 2).sum(1).tolist()
    assert np.allclose(got.explained[:4], e / np.trace(np.cov(fit.T, bias=True)))


def test_whitening_of_odd_tables(spark):
    same = [(k, [1.0, 2.0], 0, "", 1) for k in range(5)]
    assert whitening.whiten(spark.createDataFrame(same, VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    line = [(k, [float(k), 2.0 * k], 0, "", 1) for k in range(5)] + [(None, [9.0, 1e30], 0, "", 1)]
    rows = whitening.whiten(spark.createDataFrame(line, VECTORS)).collect()
    assert {r.component for r in rows} <= {1, 2} and [r.deviation for r in rows if r.vec_id is None][0] is None


@pytest.mark.parametrize("kind", ["random", "equal", "two", "tied"])
def test_no_eigenvalue_is_missed(kind):
    rng = np.random.default_rng(9)
    q, _ = np.linalg.qr(rng.standard_normal((30, 30)))
    values = {"random": rng.uniform(0, 9, 30), "equal": np.ones(30), "two": np.append([3.0, 1.0], np.zeros(28)),
              "tied": np.append([5.0] * 6, np.ones(24))}[kind]
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, v = whitening.largest_eigenpairs(a, 4)
    want = np.sort(values)[::-1][:4]
    assert np.allclose(found, want[want > 0], atol=1e-12) and np.allclose(a @ v, v * found, atol=1e-11)
    assert [whitening.count_above(a, t) for t in (0.5, 2.0, 4.0)] == [int((values > t).sum()) for t in (0.5, 2.0, 4.0)]
