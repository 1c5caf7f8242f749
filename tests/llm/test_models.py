"""Classifiers and extraction, by gradient, round trip and accuracy on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronodim.llm import html_text, language, page_layouts, queries, toxicity, url_filter
from tests.support import data_dir


def test_network_gradient_is_the_slope_of_its_loss():
    weights = {k: v.astype(float) for k, v in toxicity.initial_weights().items()}
    spelling = toxicity.Spelling.of([b"ab", b"river", b"c", b"hello"])
    tokens = np.array([[0, 1], [1, 2], [3, 0], [2, 2]])
    valid = np.array([[1, 1], [1, 1], [1, 1], [1, 0]], bool)
    labels = np.array([1.0, 0.0])
    _, grad = toxicity.gradients(weights, spelling, tokens, valid, labels)
    for name, values in weights.items():
        at = np.unravel_index(np.argmax(np.abs(grad[name])), values.shape)
        losses = []
        for step in (0.01, -0.02):
            values[at] += step
            losses.append(toxicity.gradients(weights, spelling, tokens, valid, labels)[0])
        values[at] += 0.01
        assert grad[name][at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=1e-2)


def test_windows_cover_every_word():
    for n in (0, 1, 47, 48, 49, 63, 64, 65, 120, 1000):
        starts = toxicity.window_starts(n)
        assert set(range(n)) <= {i for s in starts for i in range(s, s + toxicity.WINDOW)}
        # Passages of up to half a window lie whole in one of them.
        half = min(n, toxicity.WINDOW // 2)
        assert all(any(s <= i and i + half <= s + toxicity.WINDOW for s in starts) for i in range(n - half + 1))


@pytest.fixture(scope="module")
def insult_model():
    # Sentences made up for the test: plain words, among which some hold a made-up insult.
    draw = np.random.default_rng(5)
    plain = "river town bridge water night morning people walk long road green house small light paper winter".split()
    texts = [" ".join(draw.choice(plain, draw.integers(5, 150))) for _ in range(400)]
    labels = np.arange(400) % 4 == 0
    return toxicity.fit([f"{t} you grubnak zortling {t}" if y else t for t, y in zip(texts, labels)], labels, 0.25), plain


def test_moving_a_toxic_passage_never_changes_the_decision(insult_model):
    model, plain = insult_model
    words = list(np.random.default_rng(6).choice(plain, 400))
    moved = [" ".join(words[:at] + ["you", "grubnak", "zortling"] + words[at:]) for at in range(0, 401, 5)]
    assert (model.scores(moved) >= toxicity.TOXIC_FROM).all()
    assert model.scores([" ".join(words)])[0] < toxicity.TOXIC_FROM


def test_toxicity_of_odd_texts(spark, insult_model):
    model, plain = insult_model
    rows = [(1, None), (2, ""), (3, "12 % !"), (4, "river " * 300_000), (5, "river " * 300_000 + "you grubnak zortling"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    found = [r[0] for r in docs.select(toxicity.toxicity(model, F.col("text"))).collect()]
    assert [s >= toxicity.TOXIC_FROM for s in found] == [False, False, False, False, True, False]
    assert found[0] == found[1] == found[2] == found[5] and all(0 <= s <= 1 for s in found)
    assert docs.limit(0).select(toxicity.toxicity(model, F.col("text"))).count() == 0


def test_calibration_uses_only_documents_set_aside():
    # With fewer than five toxic texts none can be set aside: only their usual share is corrected.
    few = toxicity.fit(["river town"] * 30 + ["grubnak"] * 4, np.arange(34) >= 30, 0.1, steps=5)
    assert (few.slope, few.offset) == (1.0, pytest.approx(np.log(1 / 9)))
    none = toxicity.fit(["river town"] * 30, np.zeros(30), 0.0)
    assert none.scores(["grubnak", None]).max() < 0.001
    assert toxicity.fit([], np.zeros(0), 0.0).scores([None]).shape == (1,)


def test_toxic_documents_are_told_apart_on_held_out_rows(spark):
    folder = data_dir("sf0.1")
    found = queries.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rates = {r.toxic: r.rate for r in found.where("held_out").groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.7 and rates[0] < 0.05


def test_languages_on_held_out_rows(spark):
    folder = data_dir("sf0.01")
    found = queries.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language():
    model = language.fit(["a plain text", "ein kurzer text"] * 5, ["en", "de"] * 5, np.ones(language.SIZE), 10)
    found = model.predict([None, "", "12 %", "a plain text", "ein " * 300_000])
    assert found["language"].tolist() == ["und", "und", "und", "en", "de"]
    assert found["score"].between(0, 1).all()


def test_rules_and_hosts(spark):
    rules = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
    cases = {"https://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://example.net": ("example.net", "", None, "allow"), "http://internet/": ("internet", "/", None, "allow"),
             "x://b.example.com/de/#t": ("b.example.com", "/de/", "example.com/de/", "block"), "no address": ("", "", None, "allow"),
             "https://q.org/fr/?a=http://z.net/": ("q.org", "/fr/", "org/fr/", "allow"), None: ("", "", None, "allow"),
             "https://casino-bonus.example.com/en/3": ("casino-bonus.example.com", "/en/3", None, "block")}
    urls = spark.createDataFrame([(u, 1) for u in cases], "url string, host int")
    judged = url_filter.judge(urls, url_filter.train(url_filter.starter_urls(spark)), rules)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == cases


def test_signs_in_the_path_alone(spark):
    # Addresses made up for the test.
    cases = {"https://river.example.org/casino/free-slots": "block", "https://museum.example.net/en/viagra-pills.html": "block",
             "https://river.example.org/history/paper-boats": "allow", "https://casino.example.net/science/physics.html": "block"}
    judged = url_filter.judge(spark.createDataFrame([(u,) for u in cases], "url string"),
                              url_filter.train(url_filter.starter_urls(spark)))
    assert {r.url: r.verdict for r in judged.collect()} == cases


def test_unseen_addresses_are_judged_with_known_precision_and_recall(spark):
    # Addresses on hosts that the starter table does not hold; most are made up for the test.
    unwanted = """https://www.partypoker.com/en/promotions https://casino-royal-online.net/slots
        https://bet-on-football24.com/odds https://www.unibet.com/betting/odds https://free-porn-clips.com/videos
        https://sexy-webcams.net/live https://www.xnxx.com/video-12 https://adult-dating-tonight.org/
        https://ads.trackserver.net/banner/12 https://www.torrentz-movies.to/download/torrent
        https://office-crack-keygen.com/serial https://online-pharmacy-pills.net/viagra
        https://payday-cash-loans.org/apply https://replica-rolex-shop.biz/watches https://claim-free-prize.xyz/winner
        https://888.com/blackjack https://slots-jackpot-city.com/free-spins
        http://village-hall.example.org/uploads/online-casino-slots.html
        http://poetry.example.net/cheap-viagra-pills.php""".split()
    ordinary = """https://bankofengland.co.uk/loans-statistics https://www.cam.ac.uk/research/news
        https://it.wikipedia.org/wiki/Fiume https://www.dw.com/de/themen/ https://www.cornwall-gardens.org/visit/spring
        https://docs.oracle.com/javase/tutorial/ https://www.irishtimes.com/culture/books/
        https://baking-with-emma.com/recipes/rye-bread https://www.middlesex.gov/schools/calendar
        https://www.nhm.ac.uk/discover/dinosaurs.html https://www.cyclinguk.org/routes/wales
        https://www.bundestag.de/ausschuesse https://photography-notes.com/lenses/macro
        https://www.cancer.org/treatment/types.html https://history-of-ships.org/steam/engines
        https://forum.birdwatching.net/threads/robins.20 https://www.fao.org/statistics/wheat
        https://www.sfmoma.org/artists/klee https://blog.lorvath.example.net/en/625.html""".split()
    starter = url_filter.starter_urls(spark)
    host = lambda url: url_filter.host_and_path(F.col(url))[0]
    urls = spark.createDataFrame([(u, 1) for u in unwanted] + [(u, 0) for u in ordinary], "url string, bad int")
    assert urls.join(starter.select(host("url").alias("host")), host("url") == F.col("host")).count() == 0
    judged = url_filter.judge(urls, url_filter.train(starter)).where("verdict = 'block'").collect()
    right = sum(r.bad for r in judged)
    assert right / len(judged) >= 0.95 and right / len(unwanted) >= 0.9
    assert url_filter.judge(urls.limit(0), url_filter.train(starter)).count() == 0


def test_articles_without_their_surroundings():
    model = html_text.train(page_layouts.labelled_pages())
    held = [html_text.blocks_of(p) for p in page_layouts.labelled_pages(80, seed=77)]
    right = [s == b.main for blocks in held for s, b in zip(model.states(blocks), blocks)]
    assert np.mean(right) > 0.98
    page = ("<title>T</title><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>t</b>wo<br>three<p>Four &eacute;."
            "<div class='ad'>Buy</div><script>var x='</p>';</script></article><footer>&copy; us</footer>")
    assert model.text(page) == "A & B One two three Four é."
    assert model.text(None) == model.text("") == model.text("<!-- only a note -->") == ""
    assert len(model.text(f"<article><h1>x</h1><p>{'word ' * 300_000}</p></article>")) == 1_500_001


def test_names_after_long_class_lists_count():
    model = html_text.train(page_layouts.labelled_pages())
    story = "<p>The river rose in the night and the town was cut off until noon.</p>" * 3
    page = "<div><h1>Flood</h1>{}</div><div {}id='comments'><p>I saw it too, and it was a long night.</p></div>"
    short, long = (model.text(page.format(story, names)) for names in ("", f"class='{'qx-zv ' * 200}' "))
    assert "river" in short and "I saw it" not in short and long == short


def test_drawings_that_end_at_once_hide_nothing():
    story = "The river rose again last night, and the old bridge was closed to all traffic until morning."
    for drawing in ("<svg class='icon'/>", "<svg><path d='M0'/><title>icon</title></svg>", "<math/>", "<svg><g/><circle r='1'/></svg>"):
        blocks = html_text.blocks_of(f"<article>{drawing}<p>{story}</p><div/><p>{story}</p></article>")
        assert [b.text for b in blocks] == [story, story], drawing
