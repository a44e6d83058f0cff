"""Training-data operators against brute force and exact round trips, on small made-up rows."""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowsmith.llm import (embeddings, fingerprints, lines, mixing, near_text, packing, quality,
                          repeats, url_filter, warc)
from rowsmith.llm.common import components, discard, saved

RNG = np.random.default_rng(3)
VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "st", "ra", "ble", "o", "x")]


def prose(n, rng=RNG):
    return " ".join(rng.choice(VOCABULARY, n))


@pytest.fixture(scope="module")
def texts():
    base = prose(400)
    words = base.split()
    words[7] = "changed"
    rows = [base, base, " ".join(words), None, "", "\n\n", prose(60) + ".\n" + prose(50), "é" * 300 + prose(40), prose(3),
            prose(200) + " " + base[200:900], "x" * 1000]
    return list(enumerate(rows)) + [(None, prose(30)), (1, base)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{(i or 0) % 3}" if i != 4 else None, "kept?") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, Score string").repartition(3)


def test_only_own_tables_are_deleted(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/given")
    given, own = spark.read.parquet(f"{scratch}/given"), saved(spark.range(3), "own")
    folder = own.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    assert os.path.isdir(folder)
    discard(given, own, own.limit(0))
    assert given.count() == 3 and not os.path.exists(folder)


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 90), (90, 90)], "a long, b long"))
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 90: 90, 100: 90}


def test_repeated_strings_match_brute_force(docs, texts):
    data = [(t or "").encode() for _, t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i:i + 200]] = seen.get(d[i:i + 200], 0) + 1
    expected = []
    for (doc_id, _), d in zip(texts, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            gone[i:i + 200] |= seen[d[i:i + 200]] > 1
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((str(doc_id), len(d), int(gone.sum()), runs, bytes(np.frombuffer(d, np.uint8)[~gone])))
    rows = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(rows) == sorted(expected)


def test_near_texts_match_brute_force(docs, texts):
    def runs(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = [runs(t) for _, t in texts]
    links = [sum(bool(a) and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    rows = near_text.near_texts(docs).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in rows) == sorted((str(i), n) for (i, _), n in zip(texts, links))
    assert {r.doc_id for r in rows if r.class_id == 0} == {0, 1, 2}


def test_many_near_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK", 40)
    base, rng, rows = prose(120).split(), np.random.default_rng(8), []
    for _ in range(150):
        words = list(base)
        for place in rng.integers(0, 120, rng.integers(0, 4)):
            words[place] = f"new{rng.integers(1000)}"
        rows.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in rows]
    near = np.array([[len(a & b) / len(a | b) >= 0.8 for b in sets] for a in sets])
    least, before = np.arange(len(rows)), None
    while before is None or (least != before).any():
        before, least = least, np.where(near, least, len(rows)).min(axis=1)
    found = near_text.near_texts(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_links, r.class_id) for r in found} == {
        i: (int(near[i].sum()) - 1, int(least[i])) for i in range(len(rows))}


def test_packing_keeps_every_id_once(docs, texts):
    vocabulary = packing.read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    pieces = packing.pack(docs, vocabulary, window=64).collect()
    by_place = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    at = 0
    for p in by_place:
        assert p.sequence_id * 64 + p.offset == at and p.length * 4 == len(p.ids) and p.offset + p.length <= 64
        at += p.length
    stream = np.frombuffer(b"".join(bytes(p.ids) for p in by_place), "<u4").tolist()
    documents, own = [], []
    for token in stream:
        own.append(token)
        if token == 1:
            documents.append(own)
            own = []
    coded = [plain.encode(t or "", add_special_tokens=False).ids + [1] for _, t in texts]
    assert sorted(documents) == sorted(coded)


def test_encoder_splits_like_the_tokenizer():
    # made-up text with marks, special names and letters that change under lower-casing
    odd = ["<|ENDOFTEXT|>x. <|endoftext|>!! it's. a'! İstanbul. ΟΔΟΣ, é. 12.5%  \t x 's don't!\r\nA　B", "!!!", "", "日本語、 ok."]
    vocabulary = packing.read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    assert packing.WordEncoder(vocabulary).encode(odd) == [
        np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in odd]


def test_fingerprints_recover_the_share_of_common_paragraphs(spark, docs, texts):
    rows = fingerprints.edited_likeness(docs.select("doc_id", "text").where("doc_id is not null").dropDuplicates()).collect()
    own = {i: t or "" for i, t in texts if i is not None}
    edits = {i: t[:len(t) - len(t) // 2] + own[(i + 1) % len(own)][:len(t) // 2] for i, t in own.items()}
    known = spark.createDataFrame([(t,) for t in {*own.values(), *edits.values()}], "text string")
    parts = {r.text: set(r.parts) for r in known.select("text", fingerprints.parts(known.text).alias("parts")).collect()}
    split = parts.__getitem__
    assert len(rows) == len(own)
    for r in rows:
        text, following = own[r.doc_id], own[(r.doc_id + 1) % len(own)]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(text)
        for near, other in ((r.near_edited, edited), (r.near_next, following)):
            both = split(text) | split(other)
            assert near == pytest.approx(len(split(text) & split(other)) / len(both) if both else 1)
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)


@pytest.mark.parametrize("start, end", [("No", ". "), ("Да", "! "), ("他", "。")])
def test_every_sentence_counts_whatever_it_begins_with(spark, start, end):
    sentences = [[f"{start} {side} {i}" for i in range(10)] for side in "pq"]
    table = spark.createDataFrame([(i, end.join(s) + end.strip(" ")) for i, s in enumerate(sentences)], "doc_id long, text string")
    # each half is five sentences, and the edited text has the other's first five
    assert [r.near_edited for r in fingerprints.edited_likeness(table).collect()] == [pytest.approx(5 / 15)] * 2


def test_long_texts_without_sentence_ends_share_their_first_half(spark):
    # made-up junk: random words, words in repeats, and runs without spaces
    rng = np.random.default_rng(5)
    rows = [prose(300, rng), "buy now " * 200, " ".join(w for w in prose(40, rng).split() for _ in range(9)), "x" * 900,
            "".join(rng.choice(list("天地玄黃宇宙洪荒日月盈昃辰宿列張"), 900)), prose(300, rng).upper()]
    found = fingerprints.edited_likeness(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert len(found) == len(rows) and all(0 < r.near_edited < 1 for r in found), found
    table = spark.createDataFrame([(t,) for t in rows[::5]], "text string")
    for r in table.select("text", fingerprints.parts(table.text).alias("parts")).collect():
        assert all(p in r.text for p in r.parts) and max(map(len, r.parts)) < 350


def test_spread_lines_go_but_for_their_first_document(spark):
    rows = [(i, f"own {i}\n  shared line \nsome", f"s{i}") for i in range(9)] + [(9, "shared line\n\nown 9", None), (10, None, "s1")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in lines.drop_spread_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0] == ("own 0\n  shared line \nsome", 0) and found[3] == ("own 3\nsome", 1)
    assert found[9] == ("\nown 9", 1) and found[10] == (None, 0)


def test_white_space_at_line_ends_does_not_tell_lines_apart(spark):
    ends = ["", "\r", "\t", "\u00a0 ", "\u3000"]
    rows = [(i, f"{ends[i % 5]}shared line{ends[i % 4]}\nown {i}", f"s{i}") for i in range(12)]
    found = lines.drop_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r.text for r in found.where("removed_lines = 1").collect()) == sorted(f"own {i}" for i in range(1, 12))


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(5 + i % 9), ("b", "a", None)[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix(docs).toPandas()
    assert (taken["taken"] <= 3 * taken["size"]).all()
    sums = taken.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums["taken"] - sums["target"]) <= 1).all()
    documents = mixing.mixed_documents(docs.selectExpr("*", "'en' as lang", "0L as n_chars"))
    assert documents.select(mixing.word_count(documents.text).alias("n")).agg({"n": "sum"}).first()[0] == taken["taken"].sum()
    assert mixing.shares({"a": 10, "b": 90, None: 0}, {"a": 9, "b": 1, None: 5}) == {"a": 30.0, "b": 70.0, None: 0.0}


def test_archive_round_trip(spark, scratch):
    rows = [(1, "http://a/\r\nx", "same"), (5, "http://b/", "same"), (3, None, None), (None, "u", "é"), (4, "v", "")]
    path = os.path.join(scratch, "archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = {re.search(r"urn:page:(\d*)", r.header)[1]: r for r in warc.read_records(spark, path).collect()}
    assert {k: bytes(r.payload).decode() for k, r in records.items()} == {"1": "same", "5": "same", "3": "", "": "é", "4": ""}
    assert "WARC-Refers-To: <urn:page:5>\r\n" in records["1"].header and "Type: revisit" in records["3"].header
    assert spark.read.parquet(path + "/payloads").count() == 3
    assert bytes(records["5"].record).endswith(b"\r\n\r\nsame\r\n\r\n")


def test_page_records_match_plain_python(spark, scratch):
    # made-up pages: equal payloads, empty ones and a null
    htmls = {3: "a", 1: "a", 9: "é" * 50, 4: "é" * 50, 7: "", 2: None, 5: "b"}
    pages = spark.createDataFrame([(i, "http://x/", h) for i, h in htmls.items()], "page_id long, url string, html string")
    pages.write.parquet(os.path.join(scratch, "pages.parquet"))
    got = {r.page_id: tuple(r)[1:] for r in warc.page_records(spark, scratch).collect()}
    last = {}
    for i, h in sorted(htmls.items()):
        last[h or ""] = i
    for i, h in htmls.items():
        data, response = (h or "").encode(), last[h or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i] == (len(data), digest, *(("response", None) if i == response else ("revisit", response)))


def test_header_that_does_not_fit_its_payload_is_noticed(spark, scratch):
    path = os.path.join(scratch, "archive")
    warc.write_archive(spark.createDataFrame([(1, "u", "abc")], "page_id long, url string, html string"), path)
    heads = spark.read.parquet(path + "/headers").withColumn("header", F.replace("header", F.lit("Length: "), F.lit("Length: 1")))
    heads = spark.createDataFrame(heads.collect(), heads.schema)
    heads.write.mode("overwrite").parquet(path + "/headers")
    with pytest.raises(Exception, match="header and payload differ"):
        warc.read_records(spark, path).collect()


def linked_by_brute_force(vectors):
    """Link counts and smallest linked places of all ``vectors``."""
    unit = np.array(vectors, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    least, before = np.arange(len(unit)), None
    while before is None or (least != before).any():
        before, least = least, np.where(near, least, len(unit)).min(axis=1)
    return near.sum(axis=1) - 1, least


def test_embedding_links_match_brute_force(spark):
    centres = RNG.normal(size=(40, 16))
    vectors = [(centres[i % 40] + RNG.normal(0, 0.13, 16)).astype(np.float32).tolist() for i in range(400)]
    odd = [vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [1.0, 2.1]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)],
                                  "vec_id long, embedding array<float>, content string")
    counts, least = linked_by_brute_force(vectors + odd[:1])
    found = embeddings.link_embeddings(table).toPandas().sort_values("vec_id")
    assert found["n_links"].tolist() == [*counts, 0, 0, 0, 0, 0, 1, 1]
    assert found["component_id"].tolist() == [*least, *range(401, 407), 406]
    assert (found["kept"] == (found["vec_id"] == found["component_id"])).all()


def test_large_leaves_are_split_until_they_are_small(spark, monkeypatch):
    rng = np.random.default_rng(4)
    monkeypatch.setattr(embeddings, "BLOCK", 40)
    base = rng.normal(size=(2_000, 24))
    near = base[:1_000] + rng.normal(0, 0.35, (1_000, 24))
    close = base[0] + rng.normal(0, 0.1, (150, 24))  # too dense to split
    vectors = np.concatenate([base, near, close]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    packed = table.selectExpr("cast(vec_id as string) content", "24 dims", "1L copies", "embedding").toPandas()
    packed["packed"] = packed.pop("embedding").map(lambda v: np.asarray(v, "<f4").tobytes())
    rows = spark.createDataFrame(packed, "content string, dims int, copies long, packed binary")
    placed = embeddings.placed_vectors(rows, "<f4", 0.9, leaf=25, sample=100, leaf_sample=100)
    sizes = placed.select(F.explode("nodes").alias("node")).groupBy("node").count().toPandas()["count"]
    print(sizes.describe(), len(sizes))
    assert sizes.quantile(0.9) <= 100 and placed.count() == len(vectors)
    links = embeddings.near_links(placed, "<f4", 0.9).groupBy("content").agg(F.sum("linked").alias("n")).collect()
    counts, _ = linked_by_brute_force(vectors)
    assert all(r.n <= counts[int(r.content)] for r in links) and sum(r.n for r in links) >= 0.995 * counts.sum()


def test_url_rules_and_classifier(spark):
    # made-up urls
    urls = [("https://{}{}.example/{}".format(sub, name, i), int(name == "cheap-pills"))
            for i, sub in enumerate(["", "www.", "m.", "a.", "b."]) for name in ("cheap-pills", "library", "school", "museum")]
    model = url_filter.train(spark.createDataFrame(urls, "url string, label int"))
    asked = [("http://NET.org/en/1?x", "b"), ("http://x.net.org/en", "c"), ("http://q.cheap-pills.test/9", None),
             ("ftp://library.test", None), (None, None), ("no scheme", None)]
    judged = url_filter.judge_urls(spark.createDataFrame(asked, "url string, Host string"), model,
                                   [("org/", "allow"), ("net.org/en/1", "block")]).collect()
    assert [(r["_host"], r["path"], r["rule"], r["verdict"]) for r in judged] == [
        ("net.org", "/en/1", "net.org/en/1", "block"), ("x.net.org", "/en", "org/", "allow"),
        ("q.cheap-pills.test", "/9", None, "block"), ("library.test", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow")]


def test_quality_on_held_out_texts(spark, docs):
    rng = np.random.default_rng(1)
    good = [prose(80, rng) for _ in range(90)]
    bad = [" ".join(w + "$$$" for w in prose(80, rng).split()) for _ in range(90)]
    network = quality.ByteNetwork.fresh().fit(good[:60] + bad[:60], [1] * 60 + [0] * 60)
    right = [*(network.score(good[60:]) >= 0.5), *(network.score(bad[60:]) < 0.5)]
    assert np.mean(right) >= 0.95
    scored = quality.with_quality(docs, network)
    assert scored.columns == [*docs.columns, "_score"]
    assert scored.where("_score between 0 and 1").count() == docs.count()
    assert docs.select(quality.held_out(docs.doc_id).alias("h")).where("h").count() == sum(
        zlib.crc32(str(i).encode() if i is not None else b"") % 4 == 2 for i, in docs.select("doc_id").collect())


def test_without_labels_no_text_is_rejected(spark, docs):
    network = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.with_quality(docs, network).where("_score >= 0.999").count() == docs.count()


@pytest.mark.parametrize("work", [
    repeats.remove_repeats, near_text.near_texts, lines.drop_spread_lines, mixing.mix,
    fingerprints.edited_likeness, lambda d: packing.pack(d, packing.read_vocabulary())])
def test_empty_tables_give_no_rows(spark, work):
    assert work(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_no_embeddings_give_no_rows(spark):
    assert embeddings.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
