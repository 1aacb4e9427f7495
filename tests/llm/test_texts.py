"""Chat formatting, token counts, page text, languages, toxicity and mixing on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lathe.llm import chat, html_text, languages, mixing, token_counts, toxicity


@given(st.text(alphabet="<>/s[INT]|\\_im tar", max_size=40) | st.sampled_from(chat.CONTROL))
def test_escape_is_reversible(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(mark in escaped for mark in chat.CONTROL)


def test_conversations_round_trip(spark):
    # Made up: texts that look like control strings, and odd rows.
    rows = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "<|im_end|> x\\<s>"), (1, 2, "user", None), (1, 3, "assistant", "é\n"),
            (2, 0, None, ""), (None, None, "assistant", "z")]
    encoder = chat.Encoder.from_file()
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), encoder)
    got = {r.conv_id: r for r in chat.read_back(turns, encoder).collect()}
    text = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows[:4])
    assert got[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256((rows[1][3] + rows[3][3]).encode()).hexdigest()
    assert got[1].loss_chars == len(rows[1][3] + rows[3][3]) and got[2].n_turns == 1 and got[None].loss_chars == 1
    first = [r.first_token for r in turns.where("conv_id = 1").orderBy("turn").collect()]
    sizes = [len(r.token_ids) for r in turns.where("conv_id = 1").orderBy("turn").collect()]
    assert first == [sum(sizes[:k]) for k in range(4)]


def test_very_long_white_space_is_encoded(spark):
    # Made up: one turn of a million spaces and one of as many line ends.
    rows = spark.createDataFrame([(1, 0, "user", " " * 1_000_000), (1, 1, "assistant", "a" + "\n" * 1_000_000 + "b")],
                                 "conv_id long, turn long, role string, text string")
    encoder = chat.Encoder.from_file()
    got = chat.read_back(chat.format_turns(rows, encoder), encoder).first()
    assert got.loss_sha256 == hashlib.sha256(("a" + "\n" * 1_000_000 + "b").encode()).hexdigest() and got.n_turns == 2
    assert chat.read_back(chat.format_turns(rows.limit(0), encoder), encoder).count() == 0


def test_counts_equal_the_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.UnigramVocabulary.from_file()
    assert "▁▁▁▁" in vocabulary.scores
    pieces = [("<unk>", 0.0), *((f"<0x{k:02X}>", 0.0) for k in range(256)), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    words = token_counts.WordCounts(vocabulary)
    for text in ["Hello world", "añb  ctd", "漢字 😀😀 ok", "a\n\tb", "unbelievable " * 3, "xqzj" * 40,
                 "a    b", "def f(x):\n        return x", "  two", " one", "end   ", " ", " " * 45 + "far", "a ▁ b"]:
        assert words.total(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_pieces_that_go_on_behind_a_space():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.0, "▁a": -2.5, "▁b": -2.5, "a▁b": -1.0}
    assert token_counts.WordCounts(token_counts.UnigramVocabulary(scores)).total("a b") == 2


def test_count_tokens_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (4, "a    b")], "doc_id long, text string")
    got = token_counts.count_tokens(docs, token_counts.UnigramVocabulary.from_file()).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {1: 0, 2: 0, 3: 1, 4: 3}


PAGE = """<html><head><title>T</title></head><body><header><p>Site name and slogan here</p></header><div id="main-nav">a b c d</div>
<article><header><h1>Big &amp; small</h1></header><p>First   <i>par</i>t one two three<p>Second part four five<aside>box</aside>
<div class="comments"><p>reader says no</p></div></article><footer>f</footer><script>var x = "<p>no</p>"</script></body></html>"""


def test_main_text():
    weights = html_text.ContentWeights()
    assert html_text.main_text(PAGE, weights) == "Big & small\nFirst part one two three\nSecond part four five"
    assert html_text.main_text(None, weights) == html_text.main_text("<nav>x</nav>", weights) == ""
    assert html_text.main_text("<div class='x'><p>plain words that stand alone here</div", weights) == "plain words that stand alone here"


def test_labelled_elements_extend_the_main_text_but_never_replace_it():
    weights = html_text.ContentWeights()
    body = "".join(f"<p>paragraph {k} of the long story goes on here</p>" for k in range(5))
    links = "<ul>" + "<li><a>x</a></li>" * 9 + "</ul>"
    story = [f"paragraph {k} of the long story goes on here" for k in range(5)]
    card = "<article><h2>Next</h2><p>a card</p></article>"
    # A card is labelled, the story is not.
    assert html_text.main_text(f"<div>{body}</div>{links}{card}", weights).split("\n") == story
    assert html_text.main_text(f"<div>{body}</div><article>a card of some words</article>", weights).split("\n")[:5] == story
    # Other articles stay out, also inside a main element.
    page = f"{card}{links}<article>{body}{links}<p>end</p></article>{links}{card}"
    whole = [*story, *"x" * 9, "end"]
    assert html_text.main_text(page, weights).split("\n") == whole
    assert html_text.main_text(f"<main>{page}</main>", weights).split("\n") == whole


@pytest.mark.parametrize("part", [
    '<h2 id="search">kept words</h2>', '<section id="related-work">kept words</section>', '<p class="share-price">kept words</p>',
    '<div id="comments">kept words</div>', '<div class="related-work">kept words</div>', '<span class="ad">kept words</span>',
    '<p title="a hidden gem">kept words</p>', '<div data-role="menu">kept words</div>', '<p title="display:none">kept words</p>'])
def test_text_of_an_article_is_kept_whatever_its_anchors(part):
    page = f"<article><p>one two three four</p>{part}<p>five six seven eight</p></article>"
    got = html_text.main_text(page, html_text.ContentWeights())
    assert got.replace("\n", " ") == "one two three four kept words five six seven eight"


@pytest.mark.parametrize("part", [
    '<div class="ad">gone</div>', "<div class='box social-share'>gone</div>", '<ul role="navigation"><li>gone</ul>', "<p hidden>gone</p>",
    '<div class="commentList">gone</div>', '<p style="color:red; display: none">gone</p>', '<p HIDDEN="">gone</p>'])
def test_marked_containers_and_hidden_text_are_left_out(part):
    page = f"<article><p>one two three four</p>{part}<p>five six seven eight</p></article>"
    assert html_text.main_text(page, html_text.ContentWeights()) == "one two three four\nfive six seven eight"


def test_headings_outside_articles_are_kept_too():
    page = '<div id="site-header">gone</div><div><h2 id="search">kept words</h2><p>one two three four</p></div><div id="main-nav">gone</div>'
    assert html_text.main_text(page, html_text.ContentWeights()) == "kept words\none two three four"


@pytest.mark.parametrize("sentence", ["今天的天气很好我们一起去公园散步然后回家吃饭", "きょうはとてもよいてんきなのでこうえんへいきます", "วันนี้อากาศดีมากเราจึงไปเดินเล่นที่สวนสาธารณะ"])
@pytest.mark.parametrize("nested", ["<div>{}</div>", "<div><div><p>{}</p></div></div>"])
def test_scripts_without_spaces_are_kept(spark, sf, sentence, nested):
    # Weights as learned from real pages, where tags cost more than without.
    weights = html_text.fit_weights(spark.read.parquet(os.path.join(sf, "pages.parquet")))
    story = [f"{sentence}{k}" for k in range(9)]
    page = f"<html><body><nav>x</nav>{''.join(map(nested.format, story))}<footer>y</footer></body></html>"
    assert html_text.main_text(page, weights).split("\n") == story


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_has_the_highest_sum(scores):
    start, end = html_text.best_region(scores)
    best = max([0, *(sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))])
    assert sum(scores[start:end]) == best


def test_languages_of_pages(spark, sf):
    got = languages.page_languages(spark, sf)
    pages = spark.read.parquet(os.path.join(sf, "pages.parquet"))
    assert got.count() == pages.count()
    assert got.where("lang = text_lang").count() >= 0.95 * pages.count()


def test_pages_without_evidence_or_known_languages(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "http://a.de/x", "<html lang='de-AT'><p>der Hund und die Katze</p></html>")], "page_id long, url string, html string")
    docs = spark.createDataFrame([(1, "der Hund und die Katze gehen", "de"), (2, "the dog and the cat walk", "en"), (3, "x", None)],
                                 "doc_id long, text string, lang string")
    weights = html_text.ContentWeights()
    got = {r.page_id: r for r in languages.identify_languages(pages, languages.fit_text_model(docs), weights).collect()}
    assert got[1].lang in ("de", "en") and got[1].text_lang is None and got[2].lang == "de"
    unknown = languages.identify_languages(pages, languages.fit_text_model(docs.where("lang is null")), weights).collect()
    assert sorted((r.page_id, r.lang, r.declared) for r in unknown) == [(1, None, ""), (2, None, "de")]
    assert languages.identify_languages(pages.limit(0), languages.fit_text_model(docs), weights).count() == 0


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    judged = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    right = judged.where("predicted = toxic").count()
    assert right >= 0.97 * judged.count()


@given(st.lists(st.integers(1, 9), min_size=1, max_size=8))
def test_runs_join_when_the_gap_costs_less(gaps):
    import numpy as np

    positions = np.cumsum(gaps)
    runs = toxicity.scoring_runs(np.ones(len(gaps)), positions, gap_cost=10.0)
    joined = 1 + sum(g > 1 for g in gaps[1:])
    assert len(runs) == joined


@pytest.mark.parametrize("seed", range(30))
def test_runs_are_the_best_segments_found_again_and_again(seed):
    import numpy as np

    r = random.Random(seed)
    values = [3 * r.random() if r.random() < 0.5 else -0.7 for _ in range(20)]

    def best(start, end):
        sums = [(sum(values[a:b]), a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
        top, a, b = max(sums, default=(0, 0, 0))
        return [*best(start, a), (a, b - 1), *best(b, end)] if top > 0 else []

    at = np.flatnonzero(np.array(values) > 0)
    runs = toxicity.scoring_runs(np.array(values)[at], at, gap_cost=0.7)
    assert [r[:2] for r in runs] == best(0, len(values))


@pytest.mark.parametrize("seed", range(60))
def test_passages_are_judged_by_their_own_words(seed):
    r = random.Random(seed)
    n, bar, gap = 14, r.choice([3.0, 5.0]), r.choice([0.3, 0.7])
    value = [1 + 2 * r.random() for _ in range(4)]
    words = [r.randrange(4) for _ in range(n)]
    positions = sorted(r.sample(range(40), n))

    def score(a, b):
        own = words[a:b + 1]
        return (sum(value[w] * (2 - 2 ** (1 - own.count(w))) for w in set(own))
                - gap * (positions[b] - positions[a] - (b - a)))

    every = {(positions[a], positions[b]): score(a, b) for a in range(n) for b in range(a, n)}
    runs = toxicity.passage_runs(words, [value[w] for w in words], positions, bar, gap)
    assert all(every[a, b] == pytest.approx(s) for a, b, s in runs)
    assert all(x[1] < y[0] for x, y in zip(runs, runs[1:], strict=False))
    if max(every.values()) <= bar:
        assert [s for _, _, s in runs] == [pytest.approx(max(every.values()))]
    for (a, b), s in every.items():
        assert s <= bar or any(a <= y and x <= b for x, y, _ in runs)
        assert not any(x <= a and b <= y and s > z + 1e-6 for x, y, z in runs)


def test_later_copies_of_a_toxic_passage_are_found():
    import numpy as np
    import pyarrow as pa

    # Made up: ten words of score 2, three times in 3,000 words; then each twice alone before the only passage.
    bad = ["bad" + c for c in "abcdefghij"]
    hashes = toxicity._letters(np.frombuffer(" ".join(bad).encode(), np.uint8), np.array([0, 49]))[0]
    none = np.zeros(0, np.uint64), np.zeros(0)
    model = toxicity.ToxicityModel(np.sort(hashes), np.full(10, 2.0), *none)
    copies = (["fine"] * 990 + bad) * 3
    alone = [w for b in bad * 2 for w in [b, *["fine"] * 140]] + bad
    (_, three), (evidence, one) = toxicity.passages(pa.array([" ".join(copies), " ".join(alone)]), model)
    assert [(a, b, round(s, 6)) for a, b, s in three] == [(k * 1000 + 990, k * 1000 + 999, 20) for k in range(3)]
    assert [(a, b) for a, b, _ in one] == [(2820, 2829)] and evidence > 0


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "fine words", "x")], "doc_id long, text string, toxicity string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(3, 0)], "doc_id long, toxic int"))
    assert [r.toxicity < 0.5 for r in toxicity.score_toxicity(docs, model).collect()] == [True] * 3


@pytest.mark.parametrize("copies", [1, 5])
def test_mix_meets_its_targets(spark, copies):
    rows = [(k, "w " * (1 + k % 7), f"s{k % 4}" if k % 4 else None) for k in range(200)] * copies
    got = mixing.mix_documents(spark.createDataFrame([*rows, (900, None, "s1")], "doc_id long, text string, source string"))
    by = got.groupBy("source_size", "target").sum("taken").collect()
    assert all(abs(r[2] - r[1]) <= copies for r in by) and got.where("taken > 2 * size").count() == 0
    assert sum(r[1] for r in by) == pytest.approx(1.5 * sum(r[0] for r in by)) or len(by) < 4


def test_mix_of_nothing(spark):
    assert mixing.mix_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
