"""Operators on texts, against the tokenizer libraries or plain restatements."""

import base64
import hashlib
import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtcast.llm import bpe_trie, fingerprints, line_dedup, main_text, quality, secret_scan, token_counts

# Made-up texts with what breaks tokenizers and patterns.
ODD = [
    None, "", " ", "  two  blanks ", "\n\n a\t b\r\n", "▁a ▁", "<s> hi </s><unk><0x0A>", "é ﬁ ① 　x", "\x00a\x01\x1c", "🦙 x",
    "x<|endoftext|>y <|endoftext|>", "it's we'll they've", " " * 300 + "x", "ab" * 3000, "a" * 20_000, "word " * 30_000,
    "same text again", "same text again", "ＡＢ Straße Ünïcode", "0" * 500,
]
SCHEMA = "doc_id long, text string, n_tokens string, secrets int"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(ODD)], SCHEMA).repartition(3)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    return {r[0]: r[1] if len(columns) == 1 else tuple(r[1:]) for r in rows}


def test_token_counts_equal_library(odd):
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    got = by_id(token_counts.token_counts(odd, vocabulary("piece_bpe_32k.model")), "n_tokens")
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(ODD)}


def test_long_texts_without_blanks_are_counted_in_seconds():
    path = vocabulary("piece_bpe_32k.model")
    table, draw = token_counts.MergeTable.read(path), random.Random(1)
    # Made-up texts: common Chinese characters, kana, and random letters and digits.
    for alphabet in ("的一是不了人我在有他这中大来上国个到说们", "あいうえおかきくけこさしすせそアイウエオ人大中", "abcXYZ019+/efGHijKLmnop"):
        text = "".join(draw.choices(alphabet, k=200_000))
        start = time.process_time()
        assert table.count_texts([text]) == [len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))]
        assert time.process_time() - start < 20


def test_merging_waits_where_a_lower_rank_opens():
    # After the first "ab", "aba" ranks before the second "ab".
    table = token_counts.MergeTable.build(["aba", "ab"])
    assert table.count(["abab", "ab", "ba"]).tolist() == [2, 1, 2]


def test_bpe_equals_library_and_decodes(odd):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = by_id(bpe_trie.decode(bpe_trie.encode(odd, path), path), "token_ids", "decoded")
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))
    checked = by_id(bpe_trie.encode(odd, path, exact="exact"), "token_ids", "exact")
    assert checked == {i: (got[i][0], got[i][1] == (text or "")) for i, text in enumerate(ODD)}


def test_shared_lines_stay_in_first_document(spark):
    texts = {
        1: "A shared line here\nown line of one\nshort", 2: " a SHARED line here\t\nshort\n\nA shared line here",
        3: None, 4: "", 5: "own\n\n", 6: "ÄÖ shared line ä\nx", 7: "äÖ shared line ä\nÄÖ shared line ä", 8: "a shared line here",
    }
    rows = [(i, t, "kept") for i, t in texts.items()] + [(5, "own\n\n", "kept")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines string").repartition(3)
    holders = defaultdict(set)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    out = line_dedup.drop_shared_lines(df)
    assert out.count() == len(rows)
    assert by_id(out, "text", "n_lines", "n_dropped") == want
    assert line_dedup.drop_shared_lines(df.limit(0)).count() == 0


def test_fingerprint_is_sum_of_paragraphs(spark):
    rows = [(1, "One. Two.\nThree, four. "), (2, "Three, four. One. Two.\n"), (3, "Three, four. "), (4, "One. Two.\n"), (5, None), (6, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("p", fingerprints.fingerprint(F.col("text")))
    p = by_id(df, "p")
    assert p[1] == p[2] != p[3]
    assert p[5] == p[6] == [0] * 41
    pair = spark.createDataFrame([(p[3], p[4], p[1], p[5])], "a array<long>, b array<long>, ab array<long>, none array<long>")
    sums = pair.select(
        fingerprints.added(F.col("a"), F.col("b")), fingerprints.removed(F.col("ab"), F.col("a")),
        fingerprints.likeness(F.col("ab"), F.col("ab")), fingerprints.likeness(F.col("a"), F.col("none")),
    ).first()
    assert list(sums) == [p[1], p[4], 1.0, 0.0]


def test_likeness_follows_shared_paragraphs(spark):
    part = lambda name, n: "".join(f"{name} {i}. " for i in range(n))
    rows = [(part("a", 100), part("a", 50) + part("b", 50)), (part("a", 100), part("c", 100))]
    df = spark.createDataFrame(rows, "x string, y string")
    near = df.select(fingerprints.likeness(fingerprints.fingerprint(F.col("x")), fingerprints.fingerprint(F.col("y")))).collect()
    assert 0.25 < near[0][0] < 0.75
    assert near[1][0] < 0.3


def test_secrets_have_code_point_places(spark):
    # Made-up credentials.
    texts = [
        "é password=abc12345 and TOKEN : 'zz-zz-zz'", "AKIA" + "A1B2" * 4 + "x token=abc", "f" * 24 + " " + "e" * 23,
        "secret=0123456789abcdef0123456789abcdef 🦙 api-key=nothing api_key=something", "token=token:secretly", None, "",
        "key xK9zQ2vLp8WmT4rB7nYc3HdF6 end", "thtiontionatthndedshing internationalisation",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    random = spark.createDataFrame([(base64.b64encode(hashlib.sha256(bytes([i])).digest()).decode().rstrip("="),) for i in range(99)], "string string")
    ordinary = spark.createDataFrame([(w,) for w in "internationalisation ordinary something identifiers thereafter nation edition".split() * 30], "string string")
    found = by_id(secret_scan.find_secrets(df, secret_scan.RandomnessModel.train(random, ordinary)), "secrets")
    patterns = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24),
    }
    for i, text in enumerate(texts):
        want = sorted(
            (m.start(), place, m.end(), kind)
            for place, (kind, (p, group, least)) in enumerate(patterns.items())
            for m in re.finditer(p, text or "", re.I if kind == "assign" else 0) if len(m[group]) >= least
        )
        got = [(s["start"], s["end"], s["kind"]) for s in found[i] if s["kind"] != "random"]
        assert got == [(a, b, kind) for a, _, b, kind in want]
    assert [(s["start"], s["kind"]) for s in found[7]] == [(4, "random")]
    assert found[8] == []


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site name</header>
<nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this site.</div>
<article><header><h1>Head&amp;line</h1></header><p>First  paragraph,
 with <b>bold</b> text &eacute; and more words.<p>Second one.<br>It goes on after a break.</p><div class="ad">Buy now!</div><p>Last.</p></article>
<aside>More stories that readers liked a lot this week</aside><section id="comments"><p>I think this is all wrong, and here is why.</p></section>
<form><label>Mail</label></form><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_page_furniture_out(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "plain text"), (5, "<p>open <![if x]> <b>broken </i> <"), (6, "<div " * 3000), (7, "<nav>only menus</nav>")]
    got = by_id(main_text.extract_main_text(spark.createDataFrame(rows, "doc_id long, html string")), "text")
    assert got[1].split("\n") == [
        "Head&line", "First paragraph, with bold text é and more words.", "Second one. It goes on after a break.", "Last.",
    ]
    assert [got[2], got[3], got[4], got[7]] == ["", "", "plain text", ""]
    assert got[5].startswith("open")


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_main_text_keeps_all_sections_of_an_article(around):
    for sizes in ([300] * 5, [300] * 5, [20_000], [300] * 5, [300] * 5), ([600] * 5, [600] * 5, [80] * 5, [80] * 5):
        parts = [[f"{i}{j}" + "x" * n for j, n in enumerate(part)] for i, part in enumerate(sizes)]
        body = "".join("<section>" + "".join(f"<p>{p}</p>" for p in part) + "</section>" for part in parts)
        page = f"<body><nav>Menu</nav><{around}>{body}</{around}></body>"
        assert main_text.main_text(page).split("\n") == sum(parts, [])


def test_marks_hide_neither_the_article_nor_its_topics():
    article = """<article><h1>Title</h1><p>Some words of the article come first.</p><section id="related-work"><h2 id="search">Search</h2>
<p>Others have looked for this before.</p></section><div class="related">Read this too</div></article>"""
    want = ["Title", "Some words of the article come first.", "Search", "Others have looked for this before."]
    comments = '<div id="comments"><article class="comment"><p>I do not agree.</p></article></div>'
    teasers = '<div class="related"><article><p>Another story</p></article></div>'
    for page in (
        article + comments, f'<div class="layout has-sidebar">{article}</div>{comments}{teasers}',
        f'<main><div class="has-sidebar">{article}{teasers}</div></main>',
        f'<div class="has-sidebar">{article.replace("article>", "main>")}</div>',
    ):
        assert main_text.main_text(f"<body>{page}</body>").split("\n") == want


# Made-up page parts.
STORY = [f"Paragraph {i} of the story goes on for quite a few more words than any entry of a menu does." for i in range(4)]
PARTS = {
    "story": "".join(f"<p>{p}</p>" for p in STORY), "footer": "<div>Copyright 2020 Example Inc.</div>",
    "menu": "<div><ul>" + "".join(f"<li><a href=/{i}>Entry {i} of the menu</a></li>" for i in range(60)) + "</ul></div>",
    "talk": "<div class=talk><p>I do not agree with any of this at all, and I will say so here and now.</p></div>",
}


@pytest.mark.parametrize("page", [
    "{menu}<div>{story}</div>{footer}", "{menu}<main>{story}</main>{talk}{footer}",
    "{menu}<div class=social-policy>{story}</div>{footer}", "<div>{menu}<div><div>{story}</div>{footer}</div></div>",
])
def test_density_finds_the_story_without_an_article(page):
    assert main_text.main_text("<body>" + page.format(**PARTS)).split("\n") == STORY


def test_threshold_decides_between_long_menu_and_story(monkeypatch):
    page = "<body>{menu}<div>{story}</div>".format(**PARTS)
    monkeypatch.setattr(main_text, "THRESHOLD", 0)
    assert main_text.main_text(page).startswith("Entry 0 of the menu")


def test_stray_end_tags_take_linear_time():
    start = time.process_time()
    for stray in ("</b>", "<p>"):
        assert main_text.main_text("<span>" * 20_000 + "some text" + stray * 20_000) == "some text"
    assert time.process_time() - start < 4


def test_quality_learns_and_stays_neutral_without_labels(spark, sf_dir):
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = quality.score(documents, quality.fit(documents, labels.where(~unseen)))
    checked = scored.join(labels.where(unseen), "doc_id").select("quality", "score").collect()
    assert np.mean([(r.score >= quality.KEEP_SCORE) == (r.quality == 1) for r in checked]) > 0.95
    model = quality.fit(documents, labels.where("quality = 1"))
    assert model.score(None) == model.score("any text") == pytest.approx(quality.KEEP_SCORE)
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    assert all(0 <= s <= 1 for s in by_id(quality.score(odd, model), "score").values())


def test_quality_threshold_is_an_exact_quantile(spark):
    values = [float(i * i % 997) for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "value double")
    for share in (0.0, 0.37, 1.0):
        assert abs(quality.quantile(df, share, few=5) - np.quantile(values, share)) < 1e-9


def test_quality_learns_from_every_label(spark):
    # Made-up texts: more of them than a sample would hold, so each label has to count.
    docs = spark.range(24_000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'A calm text, here.', 'BUY NOW!!! $$$') AS text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 AS int) AS quality")
    seen = []
    real, quality.quantile = quality.quantile, lambda values, share: seen.append(values.count()) or real(values, share)
    try:
        quality.fit(docs, labels)
    finally:
        quality.quantile = real
    assert seen == [24_000]


def test_quality_labels_meet_features_not_texts(spark, monkeypatch):
    plans = []
    keep = quality.materialize
    monkeypatch.setattr(
        quality, "materialize", lambda df: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), keep(df))[1]
    )
    docs = spark.createDataFrame([(i, "made up words " * (i + 1)) for i in range(8)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    quality.fit(docs, labels)
    assert plans[0].index("Join") < plans[0].index("MapInArrow")
