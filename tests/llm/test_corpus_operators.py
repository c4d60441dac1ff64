"""The corpus operators on small made-up tables with odd rows, against brute force and the public libraries."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripflow.llm import language_id, line_dedup, near_duplicates, packing, page_text, quality_classifier
from tripflow.llm import quality_rules, toxicity, vector_search
from tripflow.llm.batches import shared
from tripflow.llm.components import components
from tripflow.llm.piece_tokens import PieceEncoder, encode_documents
from tripflow.session import shared_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, n int, x string"


def sentence(seed: int, words: int, letters: str = "abcdefghij") -> str:
    """Made-up words in a fixed order."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(words))


def table(spark, rows):
    """Documents from (id, text, lang), with extra columns named like some that the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, None if i == 1 else "s", 0, "x", 1, "y") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long, repeated and one-word texts."""
    long = sentence(1, 60_000)
    rows = [(1, None, None), (2, "", "en"), (3, " \n\t ", "en"), (4, long, "en"), (5, sentence(2, 40), "en"),
            (5, sentence(2, 40), "en"), (6, "word", None), (7, "a\x00b ▁ \U0001f600\n\n tail  ", "fr")]
    return table(spark, rows)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_rules(spark, odd, none):
    got = by_id(quality_rules.apply_rules(odd))
    assert (got[1].n_words, got[2].base_failed, got[3].n_words, got[4].n_words) == (0, True, 0, 60_000)
    assert not got[5].base_failed and quality_rules.apply_rules(odd).count() == 8
    assert quality_rules.apply_rules(none).count() == 0
    text = "a b c d e f a b c d e g\nx y\nx y\n \n "
    row = by_id(quality_rules.apply_rules(table(spark, [(1, text, "en")])))[1]
    assert (row.n_repeat_words, row.n_dup_lines, row.word_chars) == (10, 1, 16)


def test_unusual_texts_of_a_group_are_dropped(spark):
    rows = [(i, sentence(i, 50), "en") for i in range(200)]
    rows.append((999, " ".join(f"{w}###" for w in sentence(7, 50).split()), "en"))
    kept = {i for i, r in by_id(quality_rules.apply_rules(table(spark, rows))).items() if r.kept}
    assert kept == set(range(200))


def test_quality_classifier(spark, odd, none):
    good = [(i, sentence(i, 60), "en") for i in range(60)]
    bad = [(i, "buy!! " * 40 + sentence(i, 5).upper(), "en") for i in range(60, 120)]
    docs = table(spark, good + bad)
    labels = docs.selectExpr("doc_id", "int(doc_id < 60) AS quality").where("doc_id % 3 != 0")
    got = by_id(quality_classifier.score_quality(docs, labels))
    assert all(r.predicted == (i < 60) for i, r in got.items() if i % 3 == 0)
    scores = quality_classifier.score_quality(odd, labels).collect()
    assert len(scores) == 8 and all(0 <= r.score <= 1 for r in scores)
    assert quality_classifier.score_quality(none, labels).count() == 0
    assert {r.score for r in quality_classifier.score_quality(odd, labels.limit(0)).collect()} == {1.0}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<%s><h1>Title &amp; more</h1><p>First  para<b>graph</b>,
 with&nbsp;a <a href="/x">link</a>.<p>Second &lt;one&gt; is left open.
<div class="ad">Buy now!</div><ul><li>item one<li>item two</ul><script>var a = "</p>";</script></%s>
<div id="comments"><p>A reader wrote a very long comment about this, longer than the article itself is, indeed.</p></div>
<aside>More</aside><form><input name=q><button>Go</button></form><footer>&copy; Site</footer>"""
ARTICLE = "Title & more\nFirst paragraph, with a link.\nSecond <one> is left open.\nitem one\nitem two"


def test_page_text(spark):
    assert page_text.main_text(PAGE % ("article", "article")) == ARTICLE
    assert page_text.main_text(PAGE % ("div", "div")) == ARTICLE
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain text"), (4, "u", "<p" * 5000), (5, "u", "<div>" * 3000 + "deep")]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {1: "", 2: "", 3: "plain text", 4: got[4], 5: "deep"}


def test_frames_named_like_furniture_keep_the_article():
    article = "<h1>Title</h1><p>The first paragraph of the story.</p><p>The second one tells a little more.</p>"
    text = "Title\nThe first paragraph of the story.\nThe second one tells a little more."
    menu = "<nav><a href=/a>A</a> <a href=/b>B</a></nav>"
    for start, end in [('<div class="site has-sidebar"><article>', "</article><aside>More</aside></div>"),
                       ('<div class="post category-social">', "</div>"), ("<form action=/>", "</form>"),
                       ('<main><div class="post category-social">', "</div></main>"),
                       ("<main><article>", "</article><aside class=related><article>A teaser</article></aside></main>")]:
        assert page_text.main_text(f"<body>{menu}{start}{article}{end}<footer>Site</footer>") == text, start
    footer = "<footer>A long line about the site and everyone who ever worked on it.</footer>"
    assert page_text.main_text(f"<body>{menu}<article>Short.</article>{footer}") == "Short."
    links = "".join(f"<li><a href=/{k}>Story number {k}</a></li>" for k in range(5))
    page = f"<body>{menu}<article><h1>List</h1><ul>{links}</ul></article>"
    assert page_text.main_text(page) == "\n".join(["List", *(f"Story number {k}" for k in range(5))])


def test_languages(spark, odd, none):
    rows = [(i, sentence(i, 30, "abcdefg"), "aa") for i in range(40)] + [(i, sentence(i, 30, "efghijk"), "bb") for i in range(40, 80)]
    docs = table(spark, rows)
    model = language_id.train_languages(docs.where("doc_id % 4 != 0"))
    got = by_id(language_id.identify_languages(docs, model))
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    # the chances of all letters after one context add up to one at most
    keys = np.unique(language_id.letter_groups(pa.array([t for _, r, _ in rows for t in r.split()]))[1])
    chance = model._chance(keys, language_id.ORDER)
    _, context = np.unique(keys >> np.uint64(16), return_inverse=True)
    assert (np.bincount(context, chance[:, 0]) < 1 + 1e-9).all() and (chance > 0).all()
    found = by_id(language_id.identify_languages(odd, model))
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[6].lang_pred in ("aa", "bb")
    assert {r.lang_pred for r in language_id.identify_languages(odd, language_id.train_languages(none)).collect()} == {"und"}


def test_a_small_language_beside_a_million_letter_groups(spark):
    # made-up texts: random signs, all seen twice, and one sentence of another language
    signs = np.random.default_rng(8).integers(0x4E00, 0x9FA5, (50_000, 22)).astype("<u4")
    words = " ".join(signs.view("<U22").ravel().tolist())
    docs = table(spark, [(1, f"{words} {words}", "large"), (2, "quick brown fox", "small")])
    found = by_id(language_id.identify_languages(docs, language_id.train_languages(docs)))
    assert [found[i].lang_pred for i in (1, 2)] == ["large", "small"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_keeps_every_token_once(spark, odd, none):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(odd, path).collect()
    whole = Tokenizer.from_file(path)
    ids = {r.doc_id: whole.encode(r.text or "", add_special_tokens=False).ids + [2] for r in odd.collect()}
    seen = Counter()
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.doc_id][p.start : p.start + p.length]
        seen[p.doc_id] += p.length
    assert seen == {i: len(v) * (2 if i == 5 else 1) for i, v in ids.items()}
    windows = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in windows.values())
    assert packing.pack_documents(none, path).count() == 0


def test_differencing_is_nearly_even():
    sizes = np.random.default_rng(3).integers(1, 1000, 900)
    shares = packing.differencing(sizes, 100)
    assert sorted(i for s in shares for i in s) == list(range(900))
    sums = [sizes[s].sum() for s in shares]
    assert max(sums) - min(sums) < 0.05 * np.mean(sums)


def test_pieces_equal_the_library(spark, odd, none):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = ["", " ", "  a   b ", "\n\n x\n y", "naïve café 東京 \U0001f600 ▁x", "<s> </s> <0x41>", "aaaaaaaaaaaaaaa" * 9,
             "Don't stop; it's 3.14159 — really?!", "\x00\x01 tab\tend", " " * 70 + "x", sentence(5, 3000, "etaoinshrdlu ,."),
             "".join(random.Random(8).choices("etaoinshrdlu", k=100_000))]
    encoder = PieceEncoder(path)
    flat, counts = encoder.encode(pa.array(texts))
    at = 0
    for text, n in zip(texts, counts.tolist(), strict=True):
        expected = library.encode(text)
        assert flat[at : at + n].tolist() == expected, text[:50]
        assert encoder.decode(flat[at : at + n]) == library.decode(expected)
        at += n
    got = encode_documents(odd, path).collect()
    assert len(got) == 8 and by_id(encode_documents(odd, path))[1].ids == np.array([1, 2], "<u4").tobytes()
    assert encode_documents(none, path).count() == 0


def brute_groups(texts: dict) -> dict:
    bags = {}
    for i, t in texts.items():
        words = [w for w in re.split("[ \t-\r]+", t or "") if w]
        n = max(1, len(words) - 4)
        bags[i] = Counter(tuple(words[k : k + 5]) for k in range(n)) if words else Counter()
    group = {i: i for i in bags}
    for a in bags:
        for b in bags:
            both = (bags[a] & bags[b]).total()
            if a < b and both and 5 * both >= 4 * (bags[a].total() + bags[b].total() - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicates(spark, odd, none):
    texts = {i: sentence(i, 120) for i in range(20)}
    for i in range(20, 80):  # copies of the first texts with one to four words changed
        words = texts[i % 7].split()
        for k in range(i % 4 + 1):
            words[(i * 31 + k * 29) % len(words)] = f"new{i}{k}"
        texts[i] = " ".join(words)
    texts |= {90: "two words", 91: "two words", 92: None, 93: "", 94: "", 95: "same " * 500, 96: "same " * 480}
    docs = table(spark, [(i, t, "en") for i, t in texts.items()])
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == brute_groups(texts)
    assert near_duplicates.near_duplicate_groups(odd).count() == 7
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    shingles = rng.integers(0, 2**52, 300).astype(np.uint64)
    a, b = rng.integers(1, 9, 300), rng.integers(1, 9, 300)
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agree = []
    for k in range(40):
        own = shingles + np.uint64(k)
        signed = near_duplicates.bag_minhash(np.repeat([0, 1], 300), np.r_[own, own], np.r_[a, b], 2)
        agree.append((signed[0] == signed[1]).mean())
    assert abs(np.mean(agree) - true) < 0.03


def test_components(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 102), (102, 101), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {100: 100, 101: 100, 102: 100}


def test_toxicity(spark, odd, none):
    # made-up insults put into half of the texts
    def text(i):
        words = sentence(i, 50).split()
        if i % 2:
            words[i % 50 : i % 50] = [["zorkface", "idiot", "gnurlbag"][i % 3]]
        return " ".join(words)

    docs = table(spark, [(i, text(i), "en") for i in range(300)])
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 200"))
    got = by_id(toxicity.score_toxicity(docs, model))
    assert np.mean([got[i].predicted == i % 2 for i in range(200, 300)]) > 0.95
    learned = [toxicity.typical_words(docs.join(labels, "doc_id").repartition(n, "text")) for n in (1, 7)]
    assert learned[0] == learned[1] and "zorkface" in sum(learned[0], [])
    scores = toxicity.score_toxicity(odd, model).collect()
    assert len(scores) == 8 and all(r.predicted == 0 for r in scores if r.doc_id < 4)
    untrained = toxicity.train_toxicity(none, labels.limit(0))
    assert toxicity.score_toxicity(none, untrained).count() == 0


def test_models_work_where_the_package_is_missing(spark, tmp_path):
    held = shared(spark, toxicity.ToxicityModel([[], [], []], np.ones(toxicity.VOTERS + 2)))
    payload = tmp_path / "model"
    payload.write_bytes(held.__closure__[0].cell_contents.value)
    code = ("import pickle, sys, pyarrow as pa; m = pickle.load(open(sys.argv[1], 'rb')); "
            "assert 'tripflow' not in sys.modules; print(m.votes(pa.array(['you idiot']))[0, 0])")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    found = subprocess.run([sys.executable, "-c", code, payload], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert found.stdout.split()[-1:] == ["1.0"], found.stderr


def brute_clean(texts: dict) -> dict:
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = {}
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    return {i: "\n".join(x for x in (t or "").split("\n")
                         if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)]))
            for i, t in texts.items()}


def test_shared_lines_go_and_come_back(spark, odd, none):
    shared = "This line stands in MANY documents."
    texts = {i: f"{sentence(i, 8)}\n {shared}\t\nshort\nshort" for i in range(5)} | {7: shared.lower(), 8: None, 9: "", 10: f"{shared}\n{shared}"}
    docs = table(spark, [(i, t, "en") for i, t in texts.items()])
    path = f"{shared_dir(spark)}/test-lines-{os.getpid()}"
    index = line_dedup.LineIndex(spark, path)
    index.add(docs.where("doc_id < 3"))
    index = line_dedup.LineIndex(spark, path)
    index.add(docs.where("doc_id >= 3"))
    got = {r.doc_id: r.text or "" for r in index.clean(docs).collect()}
    assert got == brute_clean(texts)
    docs.limit(0).write.parquet(f"{path}/step-000000003/references")  # a change that broke off
    index = line_dedup.LineIndex(spark, path)
    assert {r.doc_id: r.text or "" for r in index.clean(docs).collect()} == got
    index.remove(docs.where("doc_id NOT IN (1, 2)"))
    left = docs.where("doc_id IN (1, 2)")
    assert {r.doc_id: r.text for r in index.clean(left).collect()} == {i: texts[i] for i in (1, 2)}
    assert line_dedup.drop_shared_lines(odd, shared_dir(spark)).count() == 8
    assert line_dedup.drop_shared_lines(none, shared_dir(spark)).count() == 0


def test_counts_of_lines_leave_other_columns_alone(spark):
    docs = spark.createDataFrame([(1, "a\nb", "mine")], "doc_id bigint, text string, n_lines string")
    found = line_dedup.drop_shared_lines(docs, shared_dir(spark), ("lines", "dropped"))
    assert found.columns == ["doc_id", "text", "n_lines", "lines", "dropped"]
    assert tuple(found.first()) == (1, "a\nb", "mine", 2, 0)


def test_cuckoo_filter_takes_keys_back():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    held = line_dedup.CuckooFilter(20_000)
    assert held.add(keys[:10_000]) and held.contains(keys[:10_000]).all()
    assert held.contains(keys[10_000:]).mean() < 0.01
    held.remove(keys[:5_000])
    assert held.contains(keys[5_000:10_000]).all() and held.contains(keys[:5_000]).mean() < 0.01


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    x[:400] = x[0]  # a hot vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(9000, None, 0), (9050, [0.0] * 16, 0), (9100, [float("nan")] * 16, 0), (9150, [None] * 16, 0), (9200, [1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score int")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(3000), -score))[:5].tolist()
        hits += len(set(best) & set(got[q]))
        assert q >= 400 or got[q] == best
    assert set(got) == set(range(0, 3000, 50)) and hits >= 0.9 * 5 * 60
    few = vectors.where("vec_id IN (0, 500, 501)")
    assert vector_search.nearest_vectors(few, few.where("vec_id = 0")).count() == 2
    assert vector_search.nearest_vectors(few.limit(0), few.limit(0)).count() == 0


def test_queries_find_neighbours_among_many_lists():
    """Vectors without clusters, in 1,000 lists of 200."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((200_000, 64), dtype=np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = vector_search.fit_centroids(x[:20_000], 1000)
    score = x[-100:] @ x[:-100].T
    best = np.argpartition(-score, 5, axis=1)[:, :5]
    lists, near = graph.nearest(x[best.ravel()], vector_search.COPIES, vector_search.COPY_RATIO)
    order, opened = graph.opened(x[-100:], np.full(1000, 200), 6)
    hits = [np.isin(lists[k][near[k]], order[k // 5][opened[k // 5]]).any() for k in range(500)]
    assert np.mean(hits) > 0.9


def test_a_query_in_a_tiny_list_still_gets_all_answers(spark, monkeypatch):
    """Two vectors far from all others have a list of their own."""
    monkeypatch.setattr(vector_search, "LIST_SIZE", 5)
    rng = np.random.default_rng(6)
    x = np.eye(8)[np.arange(300) % 4] + 0.01 * rng.normal(size=(300, 8))
    x[::150] = -np.eye(8)[0] + 1e-6 * rng.normal(size=(2, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert len(found) == 5 and found[0].vec_id == 150


def test_equal_scores_go_by_the_smaller_id(spark):
    # vectors of one direction and different lengths, all equally near
    rows = [(0, [1.0, 1.0, 0.0])] + [(i, [float(i % 4 + 1)] * 2 + [0.0]) for i in range(1, 24)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    order = sorted(range(1, 24), key=lambda i: (-np.dot(rows[0][1], rows[i][1]) / (
        np.sqrt(np.dot(rows[0][1], rows[0][1])) * np.sqrt(np.dot(rows[i][1], rows[i][1]))), i))
    assert [r.vec_id for r in found] == order[:5]


def test_pages_keep_articles_that_are_named_like_furniture():
    text = "The committee met on Monday and talked about the new bridge for several hours."
    side = "<div class='sidebar'>" + "<p>Other things to read.</p>" * 3 + "</div>"
    main = page_text.main_text
    assert main(f"<body><div class='single comments-open'><article><p>{text}</p></article></div></body>") == text
    assert main(f"<body><div class='post comments-open'><p>{text}</p></div>{side}</body>") == text
    short = f"<section><h2>{text}</h2><p>Yes.</p><p>No, it is not.</p></section>"
    assert main(f"<body><nav><a href='/'>Home</a></nav>{short}</body>") == f"{text}\nYes.\nNo, it is not."
    found = main(f"<body><article><p>{text}</p><section class='search'><p>They searched the river.</p></section></article></body>")
    assert found == f"{text}\nThey searched the river."
    card = "<a href='/x'><h3>Next story</h3><p>What happened to the old bridge after the flood of last spring.</p></a>"
    cards = f"<div>{card * 3}</div>"
    assert main(f"<body><div><p>{text}</p><p>{text}</p></div>{cards}</body>") == f"{text}\n{text}"
    comments = "<div id='comments'><p>Nice article, thank you for all of it.</p></div>"
    assert main(f"<body><article><p>{text}</p>{comments}</article></body>") == text
