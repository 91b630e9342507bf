"""Corpus operators against brute-force versions on small rows that the tests make up."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from panelwise.llm import html_text, mixing, near_duplicates, packing, quality, repeats, secrets, tokens, top_k, warc
from panelwise.llm.sample_findings import sample_finding
from panelwise.llm.sample_pages import sample_page

DOCS = "doc_id long, text string, source string, n_words string"


def invented(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, shared passages, nulls, an empty and a very long text."""
    rng = random.Random(3)
    base, passage = invented(rng, 300), invented(rng, 40)
    near = base.split()
    near[150] = "changed"
    texts = [base, " ".join(near), base, None, "", "x", passage, invented(rng, 80) + " " + passage + "\n" + invented(rng, 90),
             invented(rng, 60000), "é" * 80, " " * 200, " " * 120] + [invented(rng, rng.randint(60, 200)) for _ in range(30)]
    out = [(k, t, (None, "a", "b")[k % 3], "a column of the caller") for k, t in enumerate(texts)]
    return out + [out[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_quality_measures_match_plain_counts(docs, rows):
    got = {r.doc_id: r.quality for r in quality.judge(docs).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        threes = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if threes[tuple(words[k:k + 3])] > 1 for j in range(3)}
        q = got[doc_id]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert q.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_rejects_symbol_junk_and_keeps_columns(spark):
    clean = invented(random.Random(1), 120)
    junk = " ".join(w + "###" for w in clean.split())
    kept = quality.keep_good(spark.createDataFrame([(1, clean, "a", "x"), (2, junk, "a", "x"), (3, None, None, None)], DOCS))
    assert kept.columns == ["doc_id", "text", "source", "n_words"]
    assert [r.doc_id for r in kept.collect()] == [1]


def test_equal_documents_are_judged_by_their_host(spark):
    """Invented texts: one of twelve hosts mostly has junk; a text with a few symbols passes elsewhere, but not there."""
    rng = random.Random(15)
    clean, few = invented(rng, 120), " ".join(w + "#" * (k % 14 == 0) for k, w in enumerate(invented(rng, 120).split()))
    junk = " ".join(w + "##" for w in clean.split())
    rows = [(100 * h + k, junk if k < (70 if h == 5 else 4) else invented(rng, 120), f"host{h}", "") for h in range(12) for k in range(80)]
    rows += [(9000 + h, few, f"host{h}", "") for h in range(12)] + [(9100 + h, clean, f"host{h}", "") for h in range(12)]
    docs = spark.createDataFrame(rows, DOCS)
    assert [r.source for r in quality.host_rates(docs).filter("bad_host").collect()] == ["host5"]
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert {k for k in kept if k >= 9000} == {9000 + h for h in range(12) if h != 5} | {9100 + h for h in range(12)}
    alike = docs.filter("source != 'host5'")
    assert quality.host_rates(alike).filter("bad_host").isEmpty()


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(k, invented(rng, rng.randint(1, 30)), rng.choice(("a", "a", "b", "c", None)), "") for k in range(900)], DOCS)
    plan = mixing.mix_plan(docs).toPandas()
    by = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - 1.5 * plan["size"].sum()) < 1e-3 and (by.target <= 2 * by["size"] + 1e-6).all()
    assert (abs(by.taken - by.target) <= 30).all() and (plan.taken <= 2 * plan["size"]).all()
    assert plan.sort_values("doc_id").taken.tolist() == mixing.mix_plan(docs.repartition(5)).toPandas().sort_values("doc_id").taken.tolist()


def test_near_copies_share_a_class(docs, rows):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes[0] == classes[1] == classes[2] == 0
    assert len({classes[k] for k in range(5, len(rows) - 1)}) == len(rows) - 6
    assert sorted(r.doc_id for r in near_duplicates.keep_one(docs).collect()) == [0, 3, *range(5, len(rows) - 1)]


def tf_idf(texts: list[str]) -> list[dict[str, float]]:
    """The weight of every run of five words in each text."""
    runs = [collections.Counter(" ".join(w[k:k + 5]) for k in range(len(w) - 4)) for w in map(str.split, texts)]
    documents = collections.Counter(run for found in runs for run in found)
    rarity = {run: math.log((1 + len(texts)) / (1 + n)) / math.log(1 + len(texts)) for run, n in documents.items()}
    return [{run: n * (1 + near_duplicates.RARITY * rarity[run]) for run, n in found.items()} for found in runs]


def weighted_similarity(one: dict[str, float], two: dict[str, float]) -> float:
    shared = sum(min(weight, two[run]) for run, weight in one.items() if run in two)
    return shared / (sum(one.values()) + sum(two.values()) - shared)


def test_shingles_weigh_by_how_many_documents_have_them(spark, monkeypatch):
    """Invented texts: passages in 1, 2, 3 and more of 400 documents, counted exactly over many blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    rng = random.Random(21)
    passages = [invented(rng, 12) for _ in range(30)]
    texts = [" ".join([invented(rng, 20), *(p for n, p in enumerate(passages) if k % (n + 1) == 0 and k < 40 * (n + 1))]) for k in range(400)]
    runs = [{" ".join(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    documents = collections.Counter(run for found in runs for run in found)
    assert {1, 2, 3} < set(documents.values())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    for r in near_duplicates.signed(docs, len(texts)).collect():
        assert sorted(np.frombuffer(r.frequencies, "<u4").tolist()) == sorted(documents[run] for run in runs[r.doc_id])


def test_signing_a_block_needs_little_memory():
    """Invented texts: beside the hashes of a block, only arrays of single slices are made."""
    rng = random.Random(22)
    texts = pa.array([invented(rng, 300) for _ in range(3000)])
    text, hashes, often = near_duplicates.all_sets(texts)
    counts = np.unique(hashes, return_counts=True)[1].astype(np.uint32)
    known = counts[np.unique(hashes, return_inverse=True)[1]]
    want = near_duplicates.signatures(text, hashes, often * near_duplicates.rarity(known, 3000), 3000)
    tracemalloc.start()
    try:
        keys, frequencies, sizes = near_duplicates.sign_block(texts, counts, 3000)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (keys == want).all() and (frequencies == known).all() and (sizes == np.bincount(text)).all()
    assert most < 60 * len(hashes)


def test_near_copies_within_a_template_are_all_found(spark):
    """Invented texts: many share most of their words, and some of these are near copies of each other."""
    rng = random.Random(6)
    template, texts = invented(rng, 260), []
    for _ in range(60):
        own = invented(rng, 40).split()
        texts += [" ".join([template, *own]), " ".join([template, *own[:30], *invented(rng, 10).split()])]
    # A chain: each is similar to the next, the first and the last are not.
    chain = invented(rng, 360).split()
    texts += [" ".join(chain[20 * k:20 * k + 300]) for k in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = [(a, b) for a in range(len(texts)) for b in range(a + 1, len(texts))]
    sets = tf_idf(texts)
    alike = [weighted_similarity(sets[a], sets[b]) for a, b in pairs]
    want = list(range(len(texts)))
    for (a, b), similarity in zip(pairs, alike):
        if similarity >= near_duplicates.SIMILARITY and want[a] != want[b]:
            low, high = sorted((want[a], want[b]))
            want = [low if x == high else x for x in want]
    assert 60 <= len(set(want)) < len(texts) - 50
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == dict(enumerate(want))


def test_removed_bytes_match_brute_force(docs, rows):
    texts = {k: (t or "").encode() for k, t, *_ in rows if k != 8}
    first: dict[bytes, int] = {}
    for k in sorted(texts):
        for at in range(len(texts[k]) - 49):
            first.setdefault(texts[k][at:at + 50], k)
    for r in repeats.remove_repeats(docs.filter("doc_id != 8")).collect():
        text = texts[r.doc_id]
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < r.doc_id:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (r.n_removed, bytes(r.kept), r.kept_sha256) == (sum(gone), kept, hashlib.sha256(kept).hexdigest())


def test_token_counts_and_packed_pieces_match_the_library(docs, rows):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, path).collect()}
    assert got == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t, *_ in rows}
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = collections.Counter()
    for k, t, *_ in rows:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), 4096):
            want[k, at // 4096, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes())] += 1
    packed = packing.pack_documents(docs, path).toPandas()
    assert collections.Counter(packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == want
    packed = packed.sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 4096


def test_word_ids_match_the_library_for_all_letters():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), packing.WordEncoder(path)
    letters = [chr(c) for c in range(0x21, 0x20000) if not 0xD800 <= c < 0xE000]
    texts = [f"{c}, {c}. {c}" for c in letters] + [f"Be{c}a, a{c}{c}." for c in letters] + ["पढ़, İstanbul, ΣΑΣ. ﬁn."]
    want = [packing.pack_ids(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, ids, w in zip(texts, own.encode(texts), want) if ids != w] == []


def test_word_ids_match_the_library_when_no_more_words_are_remembered(monkeypatch):
    """Invented words of Latin letters, with signs after them; each new word costs no call of the whole library."""
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), packing.WordEncoder(path)
    rng = random.Random(22)
    texts = [" ".join("".join(rng.choice("abeiorstéüßñÄİ") for _ in range(rng.randint(1, 9))) + rng.choice(("", "", ".", "...", "$%&", "'", "_!", "'s"))
                      for _ in range(60)) for _ in range(40)]
    want = [packing.pack_ids(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert list(own.encode(texts)) == want
    assert len(own.known) < 400
    assert packing._root("Straße$%&", own.apart) == ("straße", "$%&")


def test_packing_does_not_depend_on_the_shuffle_setting(spark):
    rng = random.Random(12)
    pieces = spark.createDataFrame([(k, rng.randint(1, 4096) if rng.random() < 0.2 else rng.randint(1, 900)) for k in range(4000)], "piece long, length long")
    before, used = spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in ("8", "300"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        packed = packing.pack(pieces)
        used.append(packed.select("sequence_id").distinct().count())
    spark.conf.set("spark.sql.shuffle.partitions", before)
    total = pieces.groupBy().sum("length").first()[0]
    assert used[0] == used[1] <= 1.01 * total / 4096 + 1


def test_counting_transducer_on_awkward_strings(monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own, rng = Tokenizer.from_file(path), tokens.TokenCounter(path), random.Random(4)
    parts = ["a", "the", " ", "  ", "\n", "\r\n", "'s", "12", "é", "漢字", "\xa0", "\x1c", "!!", "<|endoftext|>", "🙂", " \n", "x" * 30]
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 40)
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_token_counts_of_long_runs_without_white_space():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own, rng = Tokenizer.from_file(path), tokens.TokenCounter(path), random.Random(8)
    # Invented data in the manner of base64 and of unspaced Chinese.
    for letters in ("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+/", "漢字文書中国語の"):
        run = "".join(rng.choice(letters) for _ in range(30_000))
        for text in (f"a few words {run} and {run} more {run}", f"one {run}{run}{run}", f"{run}{run}{run} end"):
            assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = [(k, [float(x) for x in rng.normal(size=6)]) for k in range(300)]
    vectors += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, vectors[7][1]), (304, vectors[7][1])]
    got = top_k.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), top_k.F.col("vec_id") % 50 == 0, 5).collect()
    good = {k: np.floor(np.array(v) * 1024).astype(int) for k, v in vectors if k < 300 or k > 302}
    want = [(q, rank + 1, k, s) for q in good if q % 50 == 0
            for rank, (s, k) in enumerate(sorted(((-int(good[q] @ v), k) for k, v in good.items() if k != q))[:5])]
    assert sorted((r.query_id, r.rank, r.vec_id, -r.score) for r in got) == sorted(want)


def test_top_k_shuffles_its_blocks_and_searches_parts_of_them(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(top_k, "SEARCHED_TOGETHER", 7)
    numbers = np.random.default_rng(4).integers(-2000, 2000, (300, 5))
    vectors = [(i, [float(x) / 1024 for x in row]) for i, row in enumerate(numbers)]
    found = top_k.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), top_k.F.col("vec_id") % 3 == 0, 4)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    products = numbers @ numbers.T
    want = {(q, rank + 1): (v, products[q, v]) for q in range(0, 300, 3)
            for rank, v in enumerate(sorted((v for v in range(300) if v != q), key=lambda v: (-products[q, v], v))[:4])}
    assert got == want
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_archives_come_back_whole(spark, scratch):
    big = "<p>a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n</p>" + "é" * 200
    pages = [(5, "http://a/ b", big), (3, None, big), (9, "u", big), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (None, "u", big)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_pages(frame).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), None: ("revisit", 3), 1: ("response", None), 2: ("response", None), 4: ("response", None)}
    assert got[9].payload_bytes == len(big.encode()) and got[9].payload_digest == hashlib.sha256(big.encode()).hexdigest()
    warc.write_archives(frame, f"{scratch}/raw")
    index = warc.normalise(spark, f"{scratch}/raw", f"file://{scratch}/one-by-one")
    texts = {r.page_id: r.payload for r in warc.read_pages(index, f"file://{scratch}/one-by-one").collect()}
    assert bytes(texts[3]).decode() == big and texts[5] is None


def test_article_text(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            '<div class="ad">Buy this now.</div><article><h1>A  title</h1><p>One &amp; <b>tw</b>o<br>three.<p>Four.</article>'
            '<div class="comments"><p>Nice read!</p></div><footer>&copy; me</footer></body></html>')
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<")]
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1][0] == "A title One & two three. Four." and got[2] == got[3] == ("", 0)


def test_text_after_elements_without_end_tags():
    texts = lambda page: [text for text, *_ in html_text.blocks(page)]
    assert texts("<html><head><meta charset=utf-8><title>T</title><script>'</head><p>'</script><body><p>One<p>Two") == ["One", "Two"]
    assert texts("<head><title>T</title><p>One</p>") == texts("<head><title>T</title>One") == ["One"]
    assert texts("<div><datalist><option value=a>A<option value=b>B</datalist><p>One</div>Two") == ["One", "Two"]
    assert texts("<p>One</p><button>Go<p>Two</p>")[-1] == "Two" and texts("<p>One</p><script>var a<p>Two</p>") == ["One"]


def test_tags_end_where_browsers_end_them():
    texts = lambda page: [text for text, *_ in html_text.blocks(page)]
    assert texts("<p class=it's>One's</p><p title = 'a>b' class=\"c>d\">Two</p><p>it's 5\">Three") == ["One's", "Two", "it's 5\">Three"]
    # A million characters of unclosed tags take no more than a moment.
    started = time.perf_counter()
    for part in ("<a ", "<!", "<select>", "<a b='", '<p x="', "<option>", "<"):
        html_text.blocks(part * (1_000_000 // len(part)))
    assert time.perf_counter() - started < 60


def test_lists_in_articles_stay():
    items = ["Bring two litres of water and a map of the valley.", "Start before seven in the morning.", "Turn back when the clouds come down."]
    for tag in ("ul", "ol"):
        page = (f"<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>Blog</a></li></ul></nav><article><h1>A walk in the hills</h1>"
                f"<p>The path begins behind the old station and climbs for two hours.</p><{tag}>{''.join(f'<li>{i}</li>' for i in items)}</{tag}>"
                "<p>At the top there is a hut that serves soup.</p></article><footer>All rights reserved</footer></body></html>")
        text = html_text.main_texts([page], html_text.trained_labeller())[0]
        assert text == " ".join(["A walk in the hills", "The path begins behind the old station and climbs for two hours.", *items, "At the top there is a hut that serves soup."])


def test_labeller_on_held_out_pages():
    model, rng, right, total = html_text.trained_labeller(), random.Random(77), 0, 0
    for _ in range(200):
        page, labels = sample_page(rng)
        found = html_text.blocks(page)
        if found and len(found) == len(labels):
            likely = model.probabilities(html_text._vectors([found]), np.ones((len(found), 1), np.float32))[:, 0] > 0.5
            right, total = right + (likely == labels).sum(), total + len(labels)
    assert right / total > 0.97


def test_secret_filter_on_held_out_findings(spark):
    forest, rng, right = secrets.trained_filter(), random.Random(78), 0
    for _ in range(1000):
        text, start, end, secret = sample_finding(rng)
        right += (forest.scores(np.array([secrets.features(text, start, end)], float))[0] >= 0.5) == secret
    assert right > 950
    # The token is made up for this test.
    rows = [(1, 'a token = "b39f2211c596882a4510c57d72fe93aa01b2c3d4" b'), (2, "commit b39f2211c596882a4510c57d72fe93aa01b2c3d4"), (3, None)]
    got = {r.doc_id: r.text for r in secrets.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: f'a token = "{secrets.REPLACEMENT}" b', 2: rows[1][1], 3: None}


def test_secrets_inside_addresses():
    # The tokens and passwords are made up for this test.
    token, password = "ghp_" + "a8Kd03LmQz7Rt5Vx" * 2 + "9bTe", "q7Zr2Lw9Xk4T"
    texts = [f"see https://host.com/path?access_token={token}&page=2 now", f"use postgres://admin:{password}@db.host.com/main now", "see https://host.com/path?page=overview&title=introduction now"]
    found = [[text[a:b] for a, b, _ in spans] for text, spans in zip(texts, secrets.secret_spans(texts, secrets.trained_filter()))]
    assert found == [[token], [password], []]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (quality.judge(docs), mixing.mix_plan(docs), mixing.mixed(docs), near_duplicates.near_duplicate_classes(docs), repeats.remove_repeats(docs),
                   packing.pack_documents(docs, path), secrets.scan(docs)):
        assert result.count() == 0
    assert top_k.top_k(spark.createDataFrame([], "vec_id long, embedding array<double>"), top_k.F.lit(True)).count() == 0
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
