"""Whitening, collocations and main text against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from roadlens.llm import collocations, main_text, page_samples, whitening


def test_whitening_is_exact(spark):
    draw = random.Random(1)
    good = [[draw.gauss(0.1 * i, 0.3) for i in range(5)] for _ in range(300)] + [[2.0] * 5] * 40
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "kept out") for i, v in enumerate(good + odd)],
                                 "vec_id long, embedding array<double>, whitened string").repartition(7)
    model = whitening.fit_whitening(rows)
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in good]
    sums = [sum(c) for c in zip(*x, strict=True)]
    assert (model.n, model.sums) == (len(x), sums)
    centred = [[c - Fraction(s, len(x)) for c, s in zip(v, sums, strict=True)] for v in x]
    covariance = [[float(sum(v[i] * v[j] for v in centred) / len(x)) for j in range(5)] for i in range(5)]
    np.testing.assert_allclose(model.covariance, covariance, rtol=1e-15)
    found = {r["vec_id"]: r for r in whitening.whiten(rows, model).collect()}
    assert set(found) == set(range(len(good)))
    assert [int(found[i]["deviation"]) for i in found] == [
        sum((len(x) * c - s) ** 2 for c, s in zip(x[i], sums, strict=True)) for i in found]
    white = np.array([found[i]["whitened"] for i in range(len(x))])
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(5), atol=1e-9)
    assert model.identity_error() < 1e-9 and (np.diff(model.variances) <= 0).all()
    assert model.explained().sum() == pytest.approx(1)


def test_whitening_of_odd_tables(spark):
    def fit(*vectors):
        rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
        model = whitening.fit_whitening(rows)
        return model, model and whitening.whiten(rows, model).collect()

    assert fit(None, [math.nan]) == (None, None)
    model, rows = fit([1.0, 2.0], [1.0, 2.0])  # no variance at all
    assert model.identity_error() == 0 and all(math.isnan(c) for r in rows for c in r["whitened"])
    model, rows = fit([3e38, 0.0], [0.0, 1.0], [-3e38, 0.5])  # entries far beyond any usual embedding
    n, (first, second) = model.n, model.sums
    big = 2 ** 40
    assert int(rows[0]["deviation"]) == (n * (big + 100_000) - first) ** 2 + (n * 100_000 - second) ** 2


def plain_collocations(rows, most, least, inside):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= inside * count[q]}
        found = []
        for p, a in phrases.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("most", [3, 40, 5000])
def test_collocations_equal_brute_force(spark, most):
    draw = random.Random(most)
    words = [w for i, w in enumerate("The of ÉTÉ été a b C d e f g h new york city\x0bhall x\x85y 　 q%".split(" ")) for _ in range(1 + i % 5)]
    rows = [(draw.choice(["en", "en", "en", "de", None, "und"]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ". ", "\n", ",", "  "])
            for _ in range(draw.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "New York City hall")] * 30 + [("en", None), (None, ""), ("fr", " . ,"), ("it", "uno due tre")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    expected = sorted(plain_collocations(rows, most, 4, 50))
    assert expected and sorted(map(tuple, collocations.mine_collocations(docs, most, 4).collect())) == expected


def test_collocation_search_goes_on_until_enough_survive(spark):
    # Pairs inside equally frequent triples are dropped, so the best pairs alone don't fill the report.
    rows = [("en", f"a{i} b{i} c{i}. common d{i % 7}") for i in range(60)] * 4
    docs = spark.createDataFrame(rows, "lang string, text string")
    for most in (1, 5, 59, 61):
        assert sorted(map(tuple, collocations.mine_collocations(docs, most, 4).collect())) == sorted(plain_collocations(rows, most, 4, 50))
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_exact_scores_beyond_64_bits(spark):
    count = 9 * 10 ** 14
    row = spark.createDataFrame([(count, count + 7, count + 1)], "a long, l long, r long")
    assert row.select(collocations.score("a", "l", "r")).first()[0] == 1_000_000 * count * count // ((count + 7) * (count + 1))


def test_main_text_of_unseen_pages():
    field = main_text.usual_field()
    right = total = 0
    for page in page_samples.labelled_pages(200, seed=77):
        blocks = main_text.read_blocks(page)
        right += sum((b.context.label == "main") == m for b, m in zip(blocks, field.main_blocks(blocks), strict=True))
        total += len(blocks)
    assert right >= 0.98 * total


# A made-up page in a layout that the training pages don't have.
PAGE = """<!DOCTYPE html><html><head><title>Trains</title><style>p{}</style></head><body>
<header class="masthead"><p>Just another page about trains.</p><nav><ul><li><a href="/">Home</a><li><a href="/x">All</a></ul></nav></header>
<div class="cookie-banner"><p>We use cookies. By reading on you agree to them.</p><button>Fine</button></div>
<article><h1>The night   train&nbsp;returns</h1><script>var p = "</p><p>no</p>";</script><p><b>After years it runs &amp; people<br>like it.
<p>Tickets cost 5 &lt; 6 coins.</p><div class="ad">Buy new tyres now. They are the best.</div><p>It leaves at nine.</p></article>
<section id="comments"><div class="comment"><p>I liked this text about the night train very much.</p></div></section>
<form><label>Name</label><input><textarea>Your text</textarea></form><footer>&copy; Somebody</footer>"""


def test_main_text_column(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<script>x"), (5, "<p>" + "word " * 300_000 + "end.</p>"), (6, "<div>" * 20_000 + "</p></b>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    texts = dict(pages.select("page_id", main_text.main_text("html")).collect())
    assert texts[1] == "The night train returns\n\nAfter years it runs & people like it.\n\nTickets cost 5 < 6 coins.\n\nIt leaves at nine."
    assert texts[2] == texts[3] == texts[4] == texts[6] == "" and len(texts[5]) == 5 * 300_000 + 4


def test_viterbi_finds_the_best_labelling():
    field = main_text.usual_field()
    blocks = main_text.read_blocks(page_samples.labelled_pages(30, seed=5)[7])[:9]

    def weight(labels):
        own = [sum(field.weights.get(f, 0) for f in (*(b.context.around | b.context.nearest), *main_text.text_features(b))) for b in blocks]
        steps = [field.steps[a, b] for a, b in zip((2, *labels), labels)]
        return sum(w * x for w, x in zip(own, labels, strict=True)) + sum(steps)

    ways = [tuple(i >> k & 1 for k in range(len(blocks))) for i in range(2 ** len(blocks))]
    assert tuple(map(int, field.main_blocks(blocks))) == max(ways, key=weight)
