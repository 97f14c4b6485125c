"""Operators for training data against brute force, on small rows made up for the tests."""

import glob
import json
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from skyhazard.llm import (bpe, embedding_join, packing, quality_attention, quality_rules, queries,
                           sharding, token_rollups, training_order, url_filter)

SCHEMA = "doc_id long, text string, row string, stats int, id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows and columns whose names the operators also use."""
    rng = random.Random(3)
    words = [rng.choice(["tion", "the", "Ö", "ab"]) + str(k % 97) for k in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    texts = [None, "", " \n", "a b", "a b", "one two three four five", "x" * 5000, "Σ ÉÉ <|endoftext|>don't 12"]
    texts += [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 120, 10)] + [" ".join(base)] * 5
    texts += [" ".join(rng.choice(words) for _ in range(n)) for n in (30, 30, 300, 3000)]
    return spark.createDataFrame([(k, t, "r", 1, "x") for k, t in enumerate(texts)], SCHEMA)


def roots(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_encoding_equals_the_tokenizers_library(spark, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    got = {r.doc_id: r for r in bpe.encode_and_decode(docs, queries.vocabulary(spark)).collect()}
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[r.doc_id].ids, "<u4").tolist() == ids
        assert got[r.doc_id].decoded.decode() == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("share", [0.0, 0.7, 2.0])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, share):
    monkeypatch.setattr(embedding_join, "PIVOT_SHARE", share)
    monkeypatch.setattr(embedding_join, "BLOCK_ROWS", 15)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 8))
    rows = [(k, [float(x) for x in centres[k % 6] + 0.06 * rng.standard_normal(8)], k % 2) for k in range(150)]
    rows += [(150 + k, rows[0][1], 0) for k in range(10)]
    odd = [(200, None, 0), (201, [0.0] * 8, 0), (202, [float("nan")] * 8, 0), (203, rows[0][1], None), (204, [None] * 8, 0)]
    got = embedding_join.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"))
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = [(a, b) for a, b in np.argwhere(x @ x.T >= 0.98).tolist() if a < b and rows[a][2] == rows[b][2]]
    ids = [r[0] for r in rows + odd]
    links = [(rows[a][0], rows[b][0]) for a, b in links]
    want, count = roots(ids, links), {i: sum(i in p for p in links) for i in ids}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {i: (count[i], want[i]) for i in ids}


def test_packing_places_every_piece_once(spark, docs):
    rows = packing.pack_documents(docs, queries.vocabulary(spark), length=256).toPandas()
    assert rows.groupby("doc_id").length.sum().min() == 1 and rows.doc_id.nunique() == docs.count()
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 256
    plain = packing.Packing(rows.length.tolist(), 256)
    plain.best_fit(np.argsort(-rows.length, kind="stable").tolist())
    assert rows.sequence_id.nunique() <= len(plain.bins)


def test_shards_are_even_and_places_have_no_gaps(docs):
    many = (docs.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(40))))
            .select((F.col("doc_id") * 1000 + F.col("copy")).alias("doc_id"), F.substring("text", 1, 200).alias("text")))
    rows = sharding.shard_by_bytes(many, shards=4).toPandas()
    size = rows.groupby("shard")["size"].sum()
    assert size.max() - size.min() <= 210
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in rows.groupby("shard"))


def test_a_kept_map_moves_few_records(spark, scratch):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ö"), (F.col("id") % 50).cast("int")).alias("text"))
    path = f"{scratch}/map"
    sharding.create_map(spark, path, shards=4, slots=512)
    runs = [sharding.shard_by_bytes(docs, shards=n, slots=512, map_path=path).toPandas().set_index("doc_id") for n in (4, 4, 5, 3)]
    for rows, n in zip(runs, (4, 4, 5, 3)):
        held = rows.groupby("shard")["size"].sum()
        assert len(held) == n and held.max() - held.min() < 0.02 * held.mean()
        assert rows["size"].tolist() == [2 * (k % 50) + 8 for k in rows.index]
        assert rows.text_crc32.tolist() == [zlib.crc32(("ö" * (k % 50)).encode()) for k in rows.index]
    moved = [(a.shard != b.shard.reindex(a.index)).mean() for a, b in zip(runs, runs[1:])]
    assert moved[0] < 0.05 and moved[1] < 0.3 and moved[2] < 0.6
    assert sharding.read_map(spark, path)[0] == 4 and sharding.read_map(spark, path, 1)[1].count() == 512


def test_url_verdicts(spark):
    hosts = [f"h{k}.example.net" for k in range(300)]
    listed = hosts[::7]
    urls = [None, "no scheme", "HTTP://A.Example.ORG/es/1?x#y", *[f"http://{h}/p" for h in hosts]]
    got = url_filter.judge_urls(spark.createDataFrame(enumerate(urls), "page_id long, url string"), blocked=listed)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert got[0] == got[1] == ("", "", None, "allow")
    assert got[2] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert all(got[k + 3] == (h, "/p", None, "block" if h in listed else "allow") for k, h in enumerate(hosts))


@pytest.mark.parametrize("most_bits", [1 << 26, 0])
def test_long_block_list_covers_subdomains(spark, monkeypatch, most_bits):
    """By the filters, and by a join where they'd be too large."""
    monkeypatch.setattr(url_filter, "MOST_BITS", most_bits)
    blocked = spark.range(50_000).select(F.format_string("d%d.example.net", "id").alias("domain"))
    hosts = {"d7.example.net": "block", "a.b.d49999.example.net": "block", "xd7.example.net": "allow",
             "example.net": "allow", "d50000.example.net": "allow", "d7.example.net.": "allow"}
    pages = spark.createDataFrame([(k, f"http://{h}/p") for k, h in enumerate(hosts)], "page_id long, url string")
    got = url_filter.judge_urls(pages, blocked=blocked).collect()
    assert {r.host: r.verdict for r in got} == hosts


def test_filters_grow_with_the_list_alone(spark):
    keys = spark.range(200_000).select(F.format_string("h%d.net", "id").alias("key"), (F.col("id") % 2000 == 7).alias("listed"))
    levels = url_filter.build_cascade(keys)
    assert sum(f.bits for f in levels) < 40 * 100
    assert keys.filter(url_filter.is_listed(F.col("key"), levels) != F.col("listed")).count() == 0
    assert url_filter.level_size(10**6, 10**11)[1] < url_filter.MOST_BITS


def test_repeated_batches_change_no_totals(spark, docs, scratch):
    counts = spark.createDataFrame([("s", None, "v1", 5), ("s", None, "v1", 7)], "source string, lang string, tokenizer string, tokens long")
    new = counts.limit(1).withColumns({"tokenizer": F.lit("v2"), "tokens": F.lit(6)})
    assert token_rollups.commit_batch(scratch, "a", token_rollups.inserts(counts))
    assert not token_rollups.commit_batch(scratch, "a", token_rollups.inserts(counts))
    token_rollups.commit_batch(scratch, "b", token_rollups.revisions(counts, new))
    assert [tuple(r) for r in token_rollups.totals(spark, scratch).collect()] == [("s", None, "v2", 1, 6)]


def test_totals_over_revised_and_repeated_batches_equal_a_plain_sum(spark, docs, scratch, monkeypatch):
    table = docs.select("doc_id", "text", F.when(F.col("doc_id") % 3 > 0, "s").alias("source"), F.lit("en").alias("lang"))
    table.write.parquet(f"{scratch}/documents.parquet")
    commit, done = token_rollups.commit_batch, []
    monkeypatch.setattr(token_rollups, "commit_batch", lambda *a: done.append(commit(*a)))
    got = queries.count_tokens(spark, scratch).collect()
    want = (token_rollups.count_tokens(table, queries.vocabulary(spark)).groupBy(*token_rollups.KEYS)
            .agg(F.count("*"), F.sum("tokens")).collect())
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    assert done == [True, True, False] * queries.COUNT_BATCHES


def test_training_order_holds_every_token_once(spark, docs):
    spec = queries.vocabulary(spark)
    path, places = training_order.write_training_order(docs, spec, length=64, shard_rows=50)
    places = places.toPandas().sort_values("slot")
    rows = training_order.read_from(spark, path).toPandas().sort_values("slot")
    assert rows.slot.tolist() == places.slot.tolist() == list(range(len(rows))) and {len(x) for x in rows.ids} == {128}
    assert [zlib.crc32(x) for x in rows.ids] == places.ids_crc32.tolist()
    assert {d for x in places.doc_ids for d in x} == {r.doc_id for r in docs.collect()}
    # In the order of the documents, the sequences give back every document's ids.
    coded = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in bpe.encode_and_decode(docs, spec).collect()}
    found = Counter(tuple(x) for s in rows.ids for x in [np.frombuffer(s, "<u2").tolist()])
    wanted = Counter()
    for part in docs.rdd.glom().collect():
        flat = [i for r in part for i in [*coded[r.doc_id], 0]]
        flat += [0] * (-len(flat) % 64)
        wanted.update(tuple(flat[k:k + 64]) for k in range(0, len(flat), 64))
    assert found == wanted


def test_training_resumes_inside_a_shard(spark, docs):
    path, places = training_order.write_training_order(docs, queries.vocabulary(spark), length=64, shard_rows=50)
    stop, n = 73, places.count()
    assert n > 100
    every = {r.slot: bytes(r.ids) for r in training_order.read_from(spark, path).collect()}
    later = {r.slot: bytes(r.ids) for r in training_order.read_from(spark, path, stop).collect()}
    assert later == {k: v for k, v in every.items() if k >= stop} and len(every) == n
    assert training_order.read_from(spark, path, n).count() == 0
    # A job without Spark continues at the record's place in the file.
    (file,) = glob.glob(f"{path.removeprefix('file:')}/shards/shard=1/*.txt")
    with open(file, "rb") as f:
        f.seek((stop - 50) * 129)
        assert f.read(128) == every[stop]


def test_text_is_restored_from_any_pieces_of_ids():
    """Characters of several bytes are split over pieces; made up so that many have tokens of their own bytes."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY), "rb") as f:
        spec = f.read()
    encoder, decoder = bpe.Encoder(spec), bpe.Decoder(spec)
    text = "plain words \u4e2d\u6587 \U0001f680\U0001f9ec na\u00efve \u0939\u093f 12 ###"
    ids = np.frombuffer(encoder.encode_bytes([text])[0], "<u4").tolist()
    whole = "".join(decoder.text([ids]))
    assert whole.replace(" ", "") == text.replace(" ", "")
    for step in (1, 2, 3, 7):
        pieces = list(decoder.text(ids[k:k + step] for k in range(0, len(ids), step)))
        assert "".join(pieces) == whole and "\ufffd" not in whole
    assert "".join(decoder.text([[int(encoder.inner[0xE4])], []])) == "\ufffd"


@pytest.mark.parametrize("piece", ["ab", "tion", "the", "x"])
def test_streamed_words_equal_whole_ones(piece):
    """Words far longer than the window, whose tokens come out before their end is read."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY), "rb") as f:
        encoder = bpe.Encoder(f.read())
    rng = random.Random(piece)
    word = "".join(rng.choice([piece, "er", "s", "qu"]) for _ in range(4 * encoder.window)).encode()
    whole = encoder._merge([*encoder.inner[list(word[:-1])].tolist(), int(encoder.final[word[-1]])])
    assert list(encoder.stream(word)) == whole


def test_ids_are_as_wide_as_the_vocabulary_needs():
    spec = lambda top: json.dumps({"model": {"vocab": {"a": 0, "b": top}}, "added_tokens": []}).encode()
    assert [training_order.id_type(spec(t)) for t in (65_535, 65_536)] == ["<u2", "<u4"]


def test_columns_with_the_operators_own_names_change_nothing(spark):
    """Extra columns named like those that the operators add on their way."""
    names = ("id size shard slot virtual_slot bytes rows start place version host path key listed found rule domain cell home n "
             "weight side own blocks links component used ids decoded").split()
    extra = {c: F.lit("x") for c in names}
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "c")], "doc_id long, text string")
    pages = spark.createDataFrame([(1, "http://a.example.org/es/1"), (2, None)], "page_id long, url string")
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, None, 0)], "vec_id long, embedding array<float>, label int")
    spec = queries.vocabulary(spark)
    for table, f in ((docs, lambda d: sharding.shard_by_bytes(d, 2, 16)), (docs, lambda d: bpe.encode_and_decode(d, spec)),
                     (pages, url_filter.judge_urls), (vectors, embedding_join.near_duplicates)):
        plain, mixed = (sorted(map(str, f(t).collect())) for t in (table, table.withColumns(extra)))
        assert plain == mixed and len(plain) == table.count()


def test_quality_is_learned(spark, docs):
    rng = random.Random(5)
    made = [(k, " ".join(rng.choice("river stone cloud green walk".split()) + str(rng.randrange(99)) + ("###" if k % 3 == 0 else "")
                         for _ in range(60)), int(k % 3 > 0)) for k in range(600)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, quality int")
    labels, texts = labelled.drop("text"), labelled.drop("quality")
    scored = quality_attention.score_documents(texts, quality_attention.train(texts, labels)).filter("held_out")
    assert scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    rules = quality_rules.learn(texts, labels)
    judged = quality_rules.judge(texts, rules).join(labels, "doc_id")
    assert judged.filter(F.col("kept") != (F.col("quality") == 1)).count() == 0
    odd = {r.doc_id: r for r in quality_rules.judge(docs, rules).collect()}
    assert odd[0].n_words == odd[1].n_words == 0 and not odd[0].kept
    assert quality_rules.keep_good(docs, rules).columns == docs.columns
