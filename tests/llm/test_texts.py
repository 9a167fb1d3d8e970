"""Scores, identifiers, tokens, URL rules and page text, with odd input made up for the tests."""

import os
import random

import pytest

from quire.llm import bpe, main_text, personal_data, quality, toxicity, url_filter


@pytest.mark.parametrize("operator, label", [(toxicity.document_toxicity, "toxic"), (quality.document_quality, "quality")])
def test_held_out_accuracy(spark, data_root, operator, label):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = operator(spark, folder).where("held_out").join(labels, "doc_id").select("score", "predicted", label).collect()
    low, high = ([r for r in rows if r[2] == value] for value in (0, 1))
    assert sum(r.predicted == r[2] for r in rows) >= 0.95 * len(rows)
    # A document of class 1 almost always scores higher than one of class 0.
    assert sum((b.score > a.score) + (b.score == a.score) / 2 for a in low for b in high) >= 0.95 * len(low) * len(high)


def test_maximal_segments():
    import numpy as np

    # The example of the method's authors.
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])
    assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores)] == [(0, 1), (2, 3), (4, 11)]


def test_toxicity_without_labels_or_text(docs):
    model = toxicity.fit(docs([]).selectExpr("text", "1 as label"))
    rows = toxicity.score_toxicity(docs([None, "", "word"]), model).collect()
    assert [r.toxicity.evidence for r in rows] == [0, 0, 0] and rows[0].score == "kept"


def test_toxicity_scores_keep_the_share_of_all_labels(spark):
    """Made-up texts, one in ten toxic; two in three toxic ones have no telling word."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=20)) + " nasty" * (i % 30 == 0), int(i % 10 == 0)) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    few, all_rows = (toxicity.fit_on_labels(table, table, per_class=n) for n in (100, 20_000))
    assert few.probability(0) < toxicity.REJECT_AT
    assert abs(few.probability(0) - all_rows.probability(0)) < 0.03


def test_tokens_equal_merging_by_rank_and_round_trip(docs, vocabulary):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.load_ranks(vocabulary)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["", " ", "a   b", "a" * 300, "é" * 50, "\x00", "<|endoftext|>", " " * 200 + "x"] + [
        "".join(rng.choices("aeiouthsnr -=.0\n\té漢😀_", k=60)) for _ in range(500)]
    coded = bpe.encode(docs([*texts, None]), ranks)
    for r in bpe.decode(coded, ranks, chunk_ids=3).collect():
        text = "" if r.doc_id == len(texts) else texts[r.doc_id]
        ids = [int.from_bytes(r.token_ids[i : i + 4], "little") for i in range(0, len(r.token_ids), 4)]
        assert ids == library.encode_ordinary(text) and r.decoded == text
    once = bpe.round_trip(docs([*texts, None]), ranks)
    assert once.columns == ["doc_id", "score", "token_ids", "decoded", "intact"] and once.where("not intact").count() == 0
    assert once.select("doc_id", "token_ids").exceptAll(coded.select("doc_id", "token_ids")).count() == 0


def test_token_pairs_stay_apart_as_merging_says():
    """Made-up vocabularies over three letters, some with merges of falling rank."""
    rng = random.Random(5)
    for _ in range(40):
        tokens = [b"a", b"b", b"c"]
        for _ in range(30):
            joined = rng.choice(tokens) + rng.choice(tokens)
            if joined not in tokens and len(joined) < 9:
                tokens.append(joined)
        late = tokens[3:]
        if rng.random() < 0.5:
            rng.shuffle(late)
        ranks = {t: i for i, t in enumerate(tokens[:3] + late)}
        machine = bpe.Transducer(ranks)
        for a in ranks.values():
            for b in ranks.values():
                joint = machine.tokens[a] + machine.tokens[b]
                assert machine._stays_apart(a, b) == (bpe.merge_by_rank(joint, ranks) == [a, b])


def test_rules_and_learned_contexts(docs):
    # Addresses are invented; the odd one has no dots, so only its context gives it away.
    texts = [f"So my IP: 10.0.0.{i} ok" for i in range(30)] + ["So my IP: 10-0-0-77 ok", None, "", "a@b.c_d@e.f"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs(texts), ["doc_id"]).collect()}
    assert [tuple(s) for s in rows[0].ip] == [(10, 18)]
    assert [tuple(a) for a in rows[30].added] == [("ip", 10, 19)]
    assert rows[31].added == rows[32].added == [] and [tuple(s) for s in rows[33].email] == [(0, 5), (5, 11)]


def test_longest_url_rule_decides(spark):
    cases = {"http://A.Net/": ("net/", "block"), "x://m.example.net/en/1?q": ("example.net/en/", "allow"),
             "x://b.example.com/de/": ("example.com/de/", "block"), "x://a.net": (None, "allow"), "nothing": (None, "allow")}
    pages = spark.createDataFrame([(u, "mine") for u in cases] + [(None, "mine")], "url string, rule string")
    got = {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.SITE_RULES).collect()}
    assert got == cases | {None: (None, "allow")}


def test_main_text():
    page = """<body><header><h1>Site</h1></header><div><div class="sidebar"><p>links and other things to see</p></div>
      <div class="content"><h2>Title</h2><p>Short.</p><p>A long   paragraph &amp; more,<br>which goes on for a while.</p>
      <form>name</form><div class="comments"><p>I like this very much</p></div></div></div><footer>end</footer>"""
    assert main_text.main_text(page) == "Title\n\nShort.\n\nA long paragraph & more, which goes on for a while."
    assert main_text.main_text(None) == main_text.main_text("<script>x") == ""
    assert main_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_main_text_of_odd_pages():
    """Deliberately broken or unusual markup."""
    for junk in ("<![foo[", "<![ x]>", "<!x>"):
        assert main_text.main_text(f"<article><p>One</p>{junk}><p>Two</p></article>").replace(">", "").split() == ["One", "Two"]
    for name in ("content has-sidebar", "layout no-sidebar", "topic social-science"):
        page = f'<div class="{name}"><p>The text of the article</p><div class="comments"><p>Me too</p></div></div>'
        assert main_text.main_text(page).startswith("The text of the article"), name
    assert "Me too" not in main_text.main_text(page.replace("social-science", "with-social"))


def test_main_text_of_deep_pages_takes_time_in_proportion():
    import time

    began = time.process_time()
    text = main_text.main_text("".join(f"<div>level {i}" for i in range(5000)))
    assert time.process_time() - began < 1 and text.startswith("level 0\n\nlevel 1")


def test_hidden_inline_parts_leave_their_block():
    page = """<article><h2><a aria-hidden="true">#</a>Title</h2><p><span hidden>no</span>Some <i hidden>not</i>text</p>
      <p hidden>none <b>of this</b></p><span hidden>nor this</span></article>"""
    assert main_text.main_text(page) == "Title\n\nSome text"
