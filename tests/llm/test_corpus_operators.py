"""Corpus operators against brute force, on small rows made up for the tests."""

import itertools
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from custlens.llm import decontamination as dc
from custlens.llm import html_text, quality, similarity_join, toxicity
from custlens.llm.common import materialize
from custlens.llm.fingerprints import compare_edits
from custlens.llm.mixing import mix_sources
from custlens.llm.sharding import shard_documents
from custlens.llm.similarity_join import Signatures, drop_near_duplicates, link_documents
from custlens.llm.url_filter import Rule, judge_urls

DOCS = "doc_id BIGINT, text STRING, source STRING, size STRING"


def made_up_documents(n=150, seed=3):
    """Random words, with odd rows, copies, and near copies that differ in one word."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("ab cd ef gh ij kl mn op Qr ü".split()) for _ in range(rng.randint(1, 90))) for _ in range(n)]
    texts += [t.replace("ab", "zz", 1) for t in texts[:40]] + texts[:20] + [None, "", " \n ", "x" * 5000]
    return [(i, t, (None, "a", "b", "c")[i % 4], "other column") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), DOCS).repartition(3).cache()


def test_fm_index_finds_every_phrase():
    rng = np.random.default_rng(0)
    symbols = np.append(rng.integers(0, 4, 3000), 0)
    index = dc.FMIndex(symbols, 3)
    phrases = np.array([[-1, 1, 2], [3, 3, 1], [2, 2, 2], [-1, -1, 3]])
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high, strict=True):
        phrase = phrase[phrase >= 0]
        expected = [i for i in range(len(symbols) - len(phrase)) if (symbols[i : i + len(phrase)] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_decontamination_marks_and_cuts_passages(spark, docs, monkeypatch, block_bytes):
    monkeypatch.setattr(dc, "PHRASE_BLOCK_BYTES", block_bytes)
    items = [("i1", docs.where("doc_id = 3").first().text), ("i2", "never seen"), ("i3", None), (None, "zz cd")]
    benchmark = spark.createDataFrame(items, "item_id STRING, text STRING")
    phrases = set()
    for _, text in items:
        w = [x.decode() for x in dc.words_of(text)]
        phrases |= {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    for row in dc.find_contamination(docs, benchmark, window=5).collect():
        w = [x.decode() for x in dc.words_of(row.text)]
        hit = {j for p in phrases for i in range(len(w)) if tuple(w[i : i + len(p)]) == p for j in range(i, i + len(p))}
        assert {j for s in row.spans for j in range(s.start, s.stop)} == hit
    assert dc.remove_passages(docs, benchmark, 5).where("doc_id = 3").count() == 0


def test_cut_words_keeps_the_rest(spark):
    cases = [
        ("One, two THREE (four) five.", [(1, 3)], "One,  (four) five."),
        ("One, two THREE (four) five.", [(0, 1), (2, 5)], ", two ."),
        (" é1\n\nb", [(1, 2)], " é1\n\n"),
        ("all of it", [], "all of it"),
        (None, [], None),
    ]
    rows = spark.createDataFrame(cases, "text STRING, spans ARRAY<STRUCT<start: INT, stop: INT>>, kept STRING")
    for row in rows.withColumn("cut", dc.cut_words("text", "spans")).collect():
        assert row.cut == row.kept


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 60)])
def test_links_equal_all_pairs(docs, width, percent):
    rows = {r.doc_id: r for r in link_documents(docs, width, percent).collect()}
    sets = {}
    for i, text, *_ in made_up_documents():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    top = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((top[i], top[j]))
                top = {k: low if t == high else t for k, t in top.items()}
    assert {i: r.component_id for i, r in rows.items()} == top
    assert {i: r.n_shingles for i, r in rows.items()} == {i: len(s) for i, s in sets.items()}


def test_unlike_documents_with_a_common_passage_are_not_all_compared(spark, monkeypatch):
    """Random texts of which two thirds are the same passage, and one near copy; all are made up for the test."""
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    passage = words(400)
    texts = [f"{passage} {words(200)}" for _ in range(200)]
    texts.append(texts[7] + " and more")
    compared = []

    def counting(df, name):
        stored = materialize(df, name)
        compared.append(stored.count() if name == "candidate_pairs" else 0)
        return stored

    monkeypatch.setattr(similarity_join, "materialize", counting)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = {r.doc_id: r.component_id for r in link_documents(docs, exact=False).collect()}
    assert found == {i: i for i in range(200)} | {200: 7}
    assert sum(compared) < len(texts) ** 2 / 8


def test_near_duplicates_leave_one_and_keep_columns(docs):
    kept = drop_near_duplicates(docs.union(docs.where("doc_id = 5")))
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 5").count() == 1
    assert kept.where("text IS NULL").count() == 1


def test_mix_meets_targets(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 90
        assert target <= 2 * own[0].source_size + 1e-6
        assert all(r.taken <= 2 * r["size"] for r in own)


def test_mix_meets_targets_of_text_without_spaces(spark):
    rows = spark.range(400).selectExpr("id AS doc_id", "concat(repeat('字', 5000), ' ', id) AS text", "'a' AS source")
    taken = mix_sources(rows, weights=(1,), share=0.5).agg(F.sum("taken"), F.max("target")).first()
    assert abs(taken[0] - taken[1]) <= 2


def test_shards_are_even_and_slots_gapless(docs):
    rows = shard_documents(docs, shards=4).collect()
    sizes, slots = {}, {}
    for r in rows:
        assert r["size"] == len((r.text or "").encode()) + 1
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 5001


def test_fingerprints_follow_texts(docs):
    rows = {r.doc_id: r for r in compare_edits(docs).collect()}
    texts = {i: t or "" for i, t, *_ in made_up_documents()}
    assert len({r.fingerprint for r in rows.values()}) == len(set(texts.values()))
    import hashlib

    order = sorted(texts, reverse=True)
    for k, i in enumerate(order):
        text, other = texts[i], texts[order[(k + 1) % len(order)]]
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_next <= 1


def test_longest_url_rule_wins(spark):
    rules = [Rule("org", "/", "allow"), Rule("a.org", "/x", "block")]
    urls = ["http://b.A.org/xy?q", "http://a.org/y", "http://org", "no url", None, "http://ba.org/x", "x://net/#a"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id INT, url STRING")
    out = [(r.rule, r.verdict) for r in judge_urls(df, "page_id", rules=rules).orderBy("page_id").collect()]
    assert out == [("a.org/x", "block"), ("org/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("org/", "allow"), (None, "allow")]


def test_classifiers_generalise(spark):
    """Made-up texts: half hold an invented insult or end words in symbols."""
    rng = random.Random(1)
    text = lambda bad: " ".join(rng.choice(["river", "stone", "green", "walk"]) + (" blorgh" if bad and i % 9 == 0 else "") + ("###" if bad else "") for i in range(60))
    rows = [(i, text(i % 2), i % 2) for i in range(400)] + [(None, None, None), (401, "", None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, bad INT")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "bad AS toxic", "1 - bad AS quality")
    for score, wanted in ((toxicity.score_toxicity, F.col("bad")), (quality.score_quality, 1 - F.col("bad"))):
        out = score(docs, labels)
        assert out.count() == len(rows) and out.where("score IS NULL").count() == 0
        held = out.select("doc_id", "predicted").join(docs, "doc_id").where("doc_id >= 300 AND doc_id < 400")
        assert held.where(F.col("predicted") == wanted).count() >= 95


def test_every_ngram_keeps_its_own_ratio(spark):
    """Random letters, so that there are many different n-grams."""
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)), i % 2) for i in range(60)] + [(60, None, None), (60, None, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, label INT")
    ratios = toxicity.log_ratios(toxicity.count_grams(docs)).cache()
    own = {r.gram: r.ratio for r in ratios.collect()}
    out = toxicity.compare_models(docs, ratios, group_bytes=5000).collect()
    assert sorted(r.doc_id for r in out) == [r[0] for r in rows]
    for r in out:
        assert r.whole == pytest.approx(np.mean([own[g] for g in toxicity.byte_grams(rows[r.doc_id][1]).tolist()]))


def test_main_text_of_a_page():
    model = html_text.train_model((html_text.Path(html_text.__file__).with_name(html_text.LABELLED_PAGES)).read_text())
    page = "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two<p>three</article><div class='comments'><p>No</p></div><script>x</script>"
    assert html_text.main_text(f"<html><body>{page}</body></html>", model) == "A & B\nOne two\nthree"
    assert html_text.main_text(None, model) == "" and html_text.main_text("</p><", model) in ("", "<")


# Made-up blocks that articles often hold besides their text.
UNWANTED = [
    '<div class="share-bar"><a href="/1">Share on a site</a></div>',
    '<div class="advert-box"><p>Buy our lamps today.</p></div>',
    '<div class="related-items"><h3>See also</h3><ul><li><a href="/2">Other tale</a></li></ul></div>',
    '<div class="newsletter-form"><p>Get the newsletter now.</p></div>',
    '<section class="comments-area"><p>Nice words, thanks.</p></section>',
    '<nav class="breadcrumb-trail"><a href="/3">Up</a></nav>',
]


def test_unwanted_blocks_leave_their_article():
    model = html_text.train_model((html_text.Path(html_text.__file__).with_name(html_text.LABELLED_PAGES)).read_text())
    for unwanted in range(3, len(UNWANTED) + 1):
        for length in (1, 3, 8):
            story = [f"Part {i} of the story has many plain words in it." for i in range(length)]
            article = "".join(["<h1>Title</h1>", *(f"<p>{p}</p>" for p in story), *UNWANTED[:unwanted]])
            page = f"<header><p>Site</p></header><article>{article}</article><footer><p>Imprint</p></footer>"
            assert html_text.main_text(f"<html><body>{page}</body></html>", model) == "\n".join(["Title", *story])
    assert html_text.main_text("<article><p>First line here</p>One<hr>Two</article>", model) == "First line here\nOne\nTwo"


def test_marginals_equal_a_sum_over_all_labels():
    """Message passing against every way to label a small made-up page."""
    model = html_text.train_model((html_text.Path(html_text.__file__).with_name(html_text.LABELLED_PAGES)).read_text())
    elements = html_text.PageTree("<div class='post'><h2>Odd</h2><ul><li><a>x</a><li>text</ul></div><footer>end</footer>").elements
    weights = {}
    for labels in itertools.product((0, 1), repeat=len(elements)):
        weight = model.whole_page ** labels[0]
        for e, label in zip(elements, labels):
            weight *= model.odds(html_text.features(e)) ** label
            if e.parent >= 0:
                weight *= model.pairs.get(elements[e.parent].tag, model.usual)[2 * labels[e.parent] + label]
        weights[labels] = weight
    chances = [sum(w for labels, w in weights.items() if labels[i]) / sum(weights.values()) for i in range(len(elements))]
    assert model.marginals(elements) == pytest.approx(chances)


@pytest.mark.parametrize("page", ["<span>" * 100_000 + "a", "<u>a<div>" + "<span>y</u>" * 50_000, "<p>" + "<b>y<i></u>" * 50_000])
def test_broken_markup_takes_no_longer(page):
    start = time.monotonic()
    html_text.PageTree(page)
    assert time.monotonic() - start < 5


def test_formulas_stay_in_the_text():
    model = html_text.train_model((html_text.Path(html_text.__file__).with_name(html_text.LABELLED_PAGES)).read_text())
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x \\eq 2</annotation></semantics></math>"
    assert html_text.main_text(f"<html><body><article><p>Let {formula} hold.</p></article></body></html>", model) == "Let x=2 hold."


@pytest.mark.parametrize("size", [20, 90, 400, 3000])
def test_similar_sets_meet_and_unlike_ones_do_not(size):
    """Random sets that share just 80 %, signed without the subsets in which they have nothing."""
    rng = np.random.default_rng(size)
    fresh = lambda n: rng.integers(0, 1 << 64, n, dtype=np.uint64)
    signatures = Signatures(80, 3, exact=False)
    firsts = []
    for _ in range(40):
        common, other = fresh(size), fresh(size // 4)
        cut = rng.integers(0, len(other) + 1)
        a, b = (signatures.sign(np.unique(np.concatenate((common, part)))) for part in (other[:cut], other[cut:]))
        assert np.intersect1d(a, b).size
        firsts.append(a)
    if size >= 400:
        assert not any(np.intersect1d(firsts[i], firsts[j]).size for i in range(40) for j in range(i))
