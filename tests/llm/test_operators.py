"""Each operator against a brute-force version on small rows that the tests make up."""

import hashlib
import math
import random
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketmood.llm import (
    backoff_model, exact_dedup, jaccard_join, license_scan, main_text, pieces, source_mix, token_blocks, toxicity, url_filter,
    vector_search,
)
from marketmood.llm.license_texts import LICENSE_PASSAGES

DOCS = "doc_id long, text string, source string, fixed int"  # ``fixed`` clashes with an inner name


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a very long one, and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(8, 120))) for _ in range(60)]
    for text in texts[:6]:
        for _ in range(8):
            own = text.split()
            own[rng.randrange(len(own))] = "edit%d" % rng.randrange(99)
            texts.append(" ".join(own))
    texts += texts[:20] * 2 + [" ".join(rng.choices(vocabulary, k=9000)), "", None, " ", "one two", "One TWO", "é\u00a0x"]
    out = [(i, t, ["b", "a", None, "c", "a"][i % 5], 1) for i, t in enumerate(texts)]
    return out + out[:2] + [(None, texts[0], "a", 1), (3, "same id, other text", "b", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", 100)
    monkeypatch.setattr(exact_dedup, "FREQUENT_ROWS", 4)
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    want = sorted(
        (str(i), str(max(x for x in ids if x is not None)), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_near_duplicates(docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(token_blocks, "KEYS_A_TASK", 500)
    sets = []
    for _, text, *_ in rows:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[top(i)] = top(j)
    smallest = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            smallest[top(i)] = min(row[0], smallest.get(top(i), row[0]))
    want = sorted((str(r[0]), len(sets[i]), str(smallest.get(top(i)))) for i, r in enumerate(rows))
    got = jaccard_join.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_language_model_is_katz_back_off(docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(token_blocks, "KEYS_A_TASK", 500)
    learn = lambda i: i is None or i % 10 != 0
    texts = [words(r[1]) + ["</s>"] for r in rows]
    training = [t for t, r in zip(texts, rows) if learn(r[0])]
    single = Counter(w for t in training for w in t)
    double = Counter(p for t in training for p in zip(["</s>"] + t, t))
    n, v = sum(single.values()), len(single)
    d1, d2 = (backoff_model.discounts([sum(c == r for c in counts.values()) for r in range(1, 8)]) for counts in (single, double))
    cut = lambda c, d: c * (d[c] if c <= 5 else 1)
    alone = lambda w: cut(single[w], d1) / (n + 0.5) if single[w] else 1 - sum(cut(c, d1) for c in single.values()) / (n + 0.5)
    after = defaultdict(list)
    for h, w in double:
        after[h].append(w)

    def p(h, w):
        if double[h, w]:
            return cut(double[h, w], d2) / (single[h] + 0.5)
        free = 1 - sum(cut(double[h, x], d2) for x in after[h]) / (single[h] + 0.5)
        return free / (1 - sum(map(alone, after[h]))) * alone(w)

    for history in ("w1", "</s>", "never seen"):  # sums to one over all words and the unknown one
        assert sum(p(history, w) for w in [*single, "never seen"]) == pytest.approx(1)
    short = [(t, r) for t, r in zip(texts, rows) if len(t) < 1000]
    want = sorted(
        (str(r[0]), len(t), sum(w in single for w in t), round(sum(math.log10((single[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t), 4),
         round(sum(math.log10(p(h, w)) for h, w in zip(["</s>"] + t, t)), 4)) for t, r in short)
    found = backoff_model.score_texts(docs, F.coalesce(F.col("doc_id") % 10 != 0, F.lit(True))).where("n_tokens < 1000").collect()
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4), round(r.score, 4)) for r in found)
    assert all(g[:3] == w[:3] and g[3:] == pytest.approx(w[3:], abs=1e-3) for g, w in zip(got, want)) and len(got) == len(want)
    assert {r.train_tokens for r in found} == {n}
    assert backoff_model.score_texts(nothing, F.lit(True)).count() == 0


def test_source_mix(docs, rows, nothing):
    got = source_mix.taken_words(docs).collect()
    size = Counter()
    for _, text, source, _ in rows:
        size[source] += len(words(text))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    target, free = {}, set(size)
    while free:
        left, weight = sum(size.values()) - sum(target.values()), sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / weight > 3 * size[s]}
        target |= {s: 3 * size[s] if s in full else left * weights[s] / weight for s in (full or free)}
        free = free - full if full else set()
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r["size"] and r.target == pytest.approx(target[r.source])
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) < 1 for s in size)
    assert sorted(map(str, got)) == sorted(map(str, source_mix.taken_words(docs.repartition(5)).collect()))
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.taken_words(nothing).count() == 0


def test_url_filter(spark):
    urls = [
        "http://a.net/x", "https://M.Example.NET/en/1?q", "http://example.net/e", "http://example.com/de/#x", "http://badexample.com/de/",
        "http://x.org/fr/", "http://x.org/de/", "http://x.net", "no scheme.net/", "", None, "http:///net/", "a://b://c.net/", "http://a.net/x"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(df, url_filter.rule_table(spark)).collect()}
    hits = {0: ("net/", "block"), 1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: ("example.com/de/", "block"), 5: ("org/fr/", "allow"), 13: ("net/", "block")}
    assert got == {i: hits.get(i, (None, "allow")) for i in range(len(urls))}
    assert url_filter.judge_urls(df.limit(0), url_filter.rule_table(spark)).count() == 0


def test_bloom_cascade_is_exact(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("a"), F.xxhash64(F.lit(1), "id").alias("b"), "id")
    cascade = url_filter.build_cascade(keys.where("id % 3 = 0").select("a", "b"), keys.where("id % 3 <> 0").select("a", "b"))
    pdf = keys.toPandas()
    a, b = (pdf[c].to_numpy().view(np.uint64) for c in "ab")
    assert (cascade.member(a, b) == (pdf["id"] % 3 == 0)).all() and len(cascade.levels) > 2


def test_main_text(spark):
    body = "<p>First, with a comma, and words.<p>Caf&eacute;\n &amp;  more.<ul><li>one<li>two</ul>"
    page = (
        "<html><head><title>t</title></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class='cookie notice'>We use cookies, many, many, many.</div><div class=post><h1>Title</h1>" + body +
        "<script>var p = '</div>'</script></div><div id=comments><p>" + "I disagree, strongly, " * 50 + "</p></div><footer>&copy; us</footer>")
    assert main_text.extract_main_text(page) == "Title\nFirst, with a comma, and words.\nCafé & more.\none\ntwo"
    assert main_text.extract_main_text("<p title=it's>uno</p><p>dos</p><p>it's tres</p>") == "uno\ndos\nit's tres"
    assert main_text.extract_main_text("<![foo[ x ]]><p>a, b</p>") == "a, b"
    assert main_text.extract_main_text("<span>" * 100_000 + "deep") == "deep"
    assert main_text.extract_main_text("<p " + "a" * 1_000_000) == ""
    df = spark.createDataFrame([(1, page, 7), (2, None, 7), (3, "", 7)], "page_id int, html string, n_chars int")
    assert [(r.page_id, r.n_chars) for r in main_text.main_text(df).orderBy("page_id").collect()] == [(1, len(main_text.extract_main_text(page))), (2, 0), (3, 0)]


def test_main_text_in_wrappers_named_like_side_blocks():
    prose = "<p>" + "A sentence, with words. " * 20 + "</p><p>" + "Another one, as long. " * 20 + "</p>"
    want = main_text.extract_main_text(f"<body>{prose}</body>")
    side = "<div class=sidebar><p>Beside it, in short.</p></div><div id=comments><p>" + "I disagree, strongly. " * 90 + "</p></div>"
    assert len(want) > 900
    for start, end in (
        ('<div class="content has-sidebar">', "</div>"), ('<div id="page" class="header-fixed">', "</div>"), ('<div class="nav-open"><div id=menu-page>', "</div></div>"),
        ('<div class="post comments-open">', "</div>"), ("<form action=/><label>Search</label><select><option>all</select><button>Go</button>", "</form>"),
    ):
        for text in (prose, f"<article>{prose}</article>", f"<main>{prose}</main>"):
            assert main_text.extract_main_text(f"<body>{start}{text}{side}{end}<footer>Us, here.</footer></body>") == want, (start, text[:9])
    teasers = "<div class=related>" + "<article><p>Read this, too, if you like.</p></article>" * 3 + "</div>"
    assert main_text.extract_main_text(f"<div class=post>{prose}</div>{teasers}") == want
    assert main_text.extract_main_text(f"<article>{prose}</article><div class=site-footer><p>{'Terms, and more. ' * 200}</p></div>") == want
    assert main_text.extract_main_text("<div id=root></div><div class=cookie-consent><p>We use cookies, many.</p></div>") == ""


def test_main_text_keeps_parts_named_like_side_blocks():
    """Generated ids repeat a heading's words, which may be those of a menu."""
    words = "A sentence of the article, long enough to be prose, and another one. " * 3
    for part, want in [
        ('<h2 id="related-work">Related work</h2>', "Related work"), ('<h1 class="article-header">Title</h1>', "Title"),
        (f'<section id="social-history"><h2>Social history</h2><p>{words}</p></section>', f"Social history\n{words.strip()}"),
        (f'<section id="menu"><p>{words}</p><p>{words}</p><p>{words}</p></section>', "\n".join([words.strip()] * 3)),
        ('<div class="related"><p>See also</p><a href=x>Another article, with a long name, that is only a link</a></div>', ""),
        ('<div class="share">Share this</div>', ""), (f'<div class="comments"><p>{words * 4}</p></div>', ""),
    ]:
        got = main_text.extract_main_text(f"<body><nav>Home</nav><article><p>{words}</p>{part}</article></body>")
        assert got == "\n".join(filter(None, [words.strip(), want])), part


def test_main_text_keeps_short_sections():
    long, short = "<p>" + "word " * 100 + "</p>", "<p>" + "last " * 96 + "</p>"
    for tag in ("article", "main", "div"):
        page = f"<body><{tag}>Bare text first<section>{long * 5}</section><section>{short}</section><div>The end.</div> and bare<br>text with <a href=/>a link</a></{tag}></body>"
        lines = main_text.extract_main_text(page).split("\n")
        assert [lines[0], *lines[6:]] == ["Bare text first", ("last " * 96).strip(), "The end.", "and bare text with a link"], tag


def test_toxicity_from_unlabelled_text(spark):
    rng = random.Random(3)  # invented texts; "vile" marks the toxic ones
    texts = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=40)) for _ in range(900)]
    rows = [(i, t + (" vile, nasty" if i % 9 == 0 else "")) for i, t in enumerate(texts)] + [(None, None), (900, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(0, 450)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model).where("doc_id >= 450").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 9 == 0 and r.doc_id < 900) for r in scored)
    without = toxicity.train_toxicity(docs, labels.limit(0))
    assert 0 <= without.score(pa.array(["vile", None]))[0] < 0.5


def test_top_k(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 8)).round(2)
    vectors[300:500] = vectors[300]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(800, None), (850, [1.0, None]), (900, [float("nan")]), (950, [2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_k(df, shard_rows=90, block_queries=4).collect()
    whole, want = np.floor(vectors * 256), []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    assert vector_search.top_k(df.limit(0)).count() == 0


def test_license_scan(spark):
    texts = dict(license_scan.LICENSE_TEXTS[7:])
    rows = [
        (1, "x " * 90 + texts["MIT"].upper() + " y" * 90), (2, texts["ISC"].replace(" ", "\n")), (3, "Released under the MIT license"),
        (4, None), (5, ""), (6, "the license"), (7, " ".join(texts["MIT"].split()[:20])), (3, "Licensed under CC BY 4.0, and CC BY-NC 4.0")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (2, "ISC"), (3, "CC-BY-4.0"), (3, "MIT")]


def test_license_notices_of_a_few_words(spark):
    rows = [(1, "(c) us. ALL RIGHTS\nreserved"), (2, "all rights are reserved"), (3, "all rights"), (4, "x " * 50 + "All rights reserved. " * 2 + "y"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = license_scan.scan_licenses(docs).collect()
    assert sorted(map(tuple, got)) == [(i, "All-Rights-Reserved", 1.0, 1) for i in (1, 4)]
    own = spark.createDataFrame([("A", "Rights"), ("B", "are reserved"), ("C", "all rights are reserved"), ("D", "reserved y")], "license string, text string")
    got = license_scan.scan_licenses(docs, own).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "A"), (2, "A"), (2, "B"), (2, "C"), (3, "A"), (4, "A"), (4, "D")]
    with pytest.raises(ValueError):
        license_scan.scan_licenses(docs, own.selectExpr("license", "'...' AS text"))


def test_passages_of_whole_license_texts(spark):
    """A licence named in another's text is no match of its own, but a notice of its own beside that text is."""
    passages = {name: (text, " x ".join(mentions)) for name, text, mentions in LICENSE_PASSAGES}
    docs = [(name, f"{text} x {mentions}") for name, (text, mentions) in passages.items()]
    docs += [("GPL-3.0 MIT", " ".join(passages["GPL-3.0"]) + " Released under the MIT License."), ("", passages["MPL-2.0"][0][:100])]
    got = license_scan.scan_licenses(spark.createDataFrame(docs, "doc_id string, text string")).collect()
    expected = [(name, name) for name in passages] + [("GPL-3.0 MIT", "GPL-3.0"), ("GPL-3.0 MIT", "MIT")]
    assert sorted((r.doc_id, r.license) for r in got) == sorted(expected)


def test_containment_matches_brute_force(spark):
    """Templates without shared words, so that none explains another: what is found is what holds enough of their shingles."""
    rng = random.Random(5)
    words = lambda name, n: [f"{name}{rng.randrange(40)}" for _ in range(n)]
    known = {name: words(name, n) for name, n in (("a", 5), ("b", 20), ("c", 60), ("d", 150))}
    docs = []
    for i in range(60):
        name = rng.choice("abcd")
        cut = rng.randrange(len(known[name]) // 2 + 1)
        docs.append((i, words("z", rng.randrange(50)) + known[name][cut:] + words("z", rng.randrange(50))))
    grams = lambda w: {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
    expected = sorted((i, name) for i, doc in docs for name, w in known.items() if len(grams(w) & grams(doc)) >= 0.75 * len(grams(w)))
    table = lambda rows, schema: spark.createDataFrame([(key, " ".join(w)) for key, w in rows], schema)
    got = license_scan.scan_licenses(table(docs, "doc_id int, text string"), table(known.items(), "license string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == expected and 20 < len(expected) < 60


def test_licenses_that_share_words(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the "
           "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = dict(license_scan.LICENSE_TEXTS)
    cases = [
        (gnu.format("program", "General Public", "2"), "GPL-2.0"), (gnu.format("program", "General Public", "3"), "GPL-3.0"),
        (gnu.format("library", "Lesser General Public", "2.1"), "LGPL-2.1"), (gnu.format("program", "Affero General Public", "3"), "AGPL-3.0"),
        (gnu.format("program", "General Public", "2") + gnu.format("program", "General Public", "3"), "GPL-2.0 GPL-3.0"),
        (texts["BSD-2-Clause"], "BSD-2-Clause"), (texts["BSD-3-Clause"].replace("Redistributions", "* Redistributions"), "BSD-3-Clause"),
        (texts["MPL-2.0"], "MPL-2.0"), (texts["Unlicense"], "Unlicense"), ("Distributed under the MIT License", "MIT"),
        ("To the extent possible under law, we have made it. It is under CC0 1.0.", "CC0-1.0"), ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"), ("Under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"), ("The GNU General Public License is long.", ""),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id int, text string")
    got = [(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()]
    assert sorted(got) == [(i, name) for i, (_, names) in enumerate(cases) for name in names.split()]


def test_pieces_equal_the_library(docs, rows):
    import sentencepiece

    model = pieces._model_bytes(None)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    odd = ["".join(rng.choices("ab eé \n\t0http://x.y😀中   theingof", k=50)) for _ in range(500)] + ["=" * 99, "<s> <0x0A>"]
    encoder = pieces.PieceEncoder(model)
    for text, ids in zip(odd, encoder.encode(odd)):
        assert ids.tolist() == library.encode(text) and encoder.decode(ids) == text
    encoded = pieces.encode_pieces(docs.withColumn("ids", F.lit("replaced")), intact_col="intact")
    assert encoded.columns == ["doc_id", "source", "fixed", "ids", "intact"] and encoded.where("not intact").count() == 0
    back = pieces.decode_pieces(encoded)
    assert sorted((str(r.doc_id), r.text) for r in back.collect()) == sorted((str(i), text or "") for i, text, *_ in rows)


def unigram_model(scores):
    """A SentencePiece model file with these pieces, written field by field: nothing is trained."""
    def field(number, kind, data):
        return bytes([number << 3 | kind]) + (bytes([len(data)]) if kind == 2 else b"") + data

    def piece(text, score, kind):
        return field(1, 2, field(1, 2, text.encode()) + field(2, 5, struct.pack("<f", score)) + field(3, 0, bytes([kind])))

    trainer = field(2, 2, field(3, 0, b"\x01"))  # a unigram model
    normalizer = field(3, 2, field(1, 2, b"identity") + field(3, 0, b"\x01") + field(4, 0, b"\x00") + field(5, 0, b"\x01"))
    return piece("<unk>", 0.0, 2) + b"".join(piece(p, s, 1) for p, s in scores.items()) + trainer + normalizer


def test_unigram_pieces_score_best(spark):
    """Viterbi over shared prefixes finds the best-scoring pieces, as the library does."""
    import sentencepiece

    rng = random.Random(4)
    scores = {p: -rng.randint(100, 600) / 64 for p in ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "cab", "ca", "bcab", "▁b", "aa"]}
    model = unigram_model(scores)
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    texts = ["".join(rng.choices("abc ", k=rng.randint(1, 40))) for _ in range(300)] + ["", "a?b", "??", "ab é é c"]
    assert not encoder.merges
    assert [ids.tolist() for ids in encoder.encode(texts)] == [library.encode(t) for t in texts]
