"""Similarity, neighbours, URL rules, and the learned scores."""

from __future__ import annotations

import random

import numpy as np
import pytest
from samples import documents, texts
from test_text_operators import ordered, spaced

from recordforge.llm import jaccard_join, neighbours, quality, toxicity, url_filter
from recordforge.llm.components import connected_components


def smallest_reachable(sets: list[tuple[int, set]]) -> list[int]:
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return [min(sets[k][0] for k, g in enumerate(group) if g == own) for own in group]


@pytest.mark.parametrize("block, placings", [(300, 1), (300, 3), (1_000_000, 3)])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, block, placings):
    monkeypatch.setattr(jaccard_join.large_links, "__defaults__", (block, placings))
    one, two = (" ".join(f"{start}{k}" for k in range(40)) for start in "pq")
    rows = [(i, t) for i, t in texts() if i is not None] + [(70, one), (70, two), (71, one + " end"), (72, two + " end")]
    words = [spaced(t) for _, t in rows]
    sets = [(i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()) for (i, _), w in zip(rows, words)]
    expected = ordered((i, len(s), g) for (i, s), g in zip(sets, smallest_reachable(sets)))
    assert ordered(jaccard_join.similar_groups(documents(spark, rows)).collect()) == expected
    kept = jaccard_join.keep_one_of_each(documents(spark, [*rows, (None, "no id")]))
    assert {r["doc_id"] for r in kept.collect()} == {None} | {g for _, _, g in expected}


def test_sets_of_other_blocks_with_a_common_passage(spark, monkeypatch):
    """Near copies in small blocks, many of which share half their words with all others."""
    monkeypatch.setattr(jaccard_join.large_links, "__defaults__", (400, 1))
    monkeypatch.setattr(jaccard_join, "SMALL_SAMPLE", 50)
    pick = random.Random(5)
    passage = [f"common{k}" for k in range(60)]
    rows = []
    for k in range(30):
        own = [f"w{k}x{j}" for j in range(pick.choice([8, 20, 70]))]
        for copy in range(4):
            words = passage + own
            for _ in range(pick.choice([0, 1, 2, 3])):
                words[pick.randrange(len(words))] = f"edit{len(rows)}"
            rows.append((len(rows), " ".join(words)))
    sets = [(i, {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)}) for i, t in rows]
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(documents(spark, rows)).collect()}
    assert [found[i] for i, _ in rows] == smallest_reachable(sets)
    assert len(set(found.values())) > 3
    clashing = documents(spark, rows[:8]).selectExpr("*", "1 AS _text", "2 AS _kept", "3 AS id", "4 AS row")
    assert jaccard_join.keep_one_of_each(clashing).columns == clashing.columns


def test_small_sets_need_few_subsets():
    for a in range(1, 14):
        for b in range(-(-4 * a // 5), 5 * a // 4 + 1):
            c = jaccard_join.overlap(a, b)
            assert c <= min(a, b) and 100 * c >= 80 * (a + b - c) and 100 * (c - 1) < 80 * (a + b - c + 1)


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 101), (102, 100), (200, 200), (None, 5)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100, 102: 100, 200: 200}


def test_neighbours_recall_copies_and_ties(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(60, 16))
    vectors = [(k, (centres[k % 60] + 0.3 * draw.normal(size=16)).astype(np.float32).tolist()) for k in range(3000)]
    vectors += [(5000 + k, vectors[0][1]) for k in range(50)]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], "vec_id long, embedding array<float>, score int")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10, least=300, share=0.1, block_rows=1000).toPandas()
    x, ids, hits = np.array([v for _, v in vectors], np.float64), np.array([i for i, _ in vectors]), 0
    asked = [k for k, i in enumerate(ids) if i % 20 == 0]
    for k in asked:
        score = x @ x[k]
        best = [ids[j] for j in np.lexsort((ids, -score)) if j != k][:10]
        own = found[found.query_id == ids[k]].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].is_monotonic_decreasing
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 9 * len(asked)
    few = neighbours.nearest(table.where("vec_id < 4"), table.where("vec_id = 0"), 10)
    assert few.count() == 3


def test_rules_aliases_and_explicit_allows(spark):
    rules = (("block", "net/"), ("allow", "good.net/a/"), ("block", "bad.org/"))
    link = '<link href="{}" rel="canonical">'
    pages = [
        (1, "http://x.NET/p?q", None), (2, "https://www.good.net/a/1#f", ""), (3, "http://alias.com/1", link.format("http://bad.org/9")), (4, "http://alias.com/2", '<meta http-equiv="refresh" content="0; url=/1">'),
        (5, "http://other.com/", link.format("http://good.net/a/7")), (6, "http://other.com/", link.format("http://bad.org/8")), (7, None, None), (8, "no scheme", "x"), (9, "http://internet/", "x"), (9, "http://internet/", "x"),
    ]
    found = url_filter.judge(spark.createDataFrame([(*p, "v") for p in pages], "page_id long, url string, html string, verdict string"), rules).collect()
    assert ordered((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found) == ordered([
        (1, "x.net", "/p", "net/", "block"), (2, "www.good.net", "/a/1", "good.net/a/", "allow"), (3, "alias.com", "/1", None, "block"), (4, "alias.com", "/2", None, "block"),
        (5, "other.com", "/", None, "allow"), (6, "other.com", "/", None, "allow"), (7, "", "", None, "allow"), (8, "", "", None, "allow"), (9, "internet", "/", None, "allow"), (9, "internet", "/", None, "allow"),
    ])


def test_relative_and_encoded_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.com/x/1", link.format("bad.html")), (2, "http://a.com/x/y/2?p#f", link.format("../bad.html")), (3, "http://a.com/x/bad.html", link.format("http://bad.org/")),
        (4, "http://b.com/q?id=4", link.format("?id=5&amp;copy=1")), (5, "http://b.com/q?id=5&copy=1", '<meta http-equiv=refresh content="0; url=//bad.org/?a&#38;b">'),
        (6, "http://c.com/d/", '<base href="/x/">' + link.format("bad.html")), (7, "http://c.com/x/bad.html", link.format("http://bad.org/")), (8, "http://c.com/d/bad.html", link.format("http://[x/")),
    ]
    found = url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), (("block", "bad.org/"),)).collect()
    assert {r["page_id"] for r in found if r["verdict"] == "block" and r["by_alias"]} == {1, 2, 3, 4, 5, 6, 7}
    assert url_filter.decoded("?a=1&copy=2&notit;&amp") == "?a=1&copy=2&notit;&"


def labelled(spark):
    """Invented texts; "blarg" and words that start with "grumf" stand for insults, and signs for junk."""
    pick = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bdkl" for b in "aeiou" for c in "mnrst"]
    rows = []
    for k in range(400):
        text = [pick.choice(words) for _ in range(pick.randint(20, 60))]
        toxic, poor = k % 4 == 0, k % 5 == 0
        for _ in range(3 if toxic else 0):
            text.insert(pick.randrange(len(text)), pick.choice(["blarg", f"grumf{pick.choice(words)}"]))
        rows.append((k, " ".join(w + "%%" if poor else w for w in text), int(toxic), 0 if poor else 2))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, grade int")


def test_toxicity_learns_words_and_starts_of_words(spark):
    table = labelled(spark)
    lexicon = toxicity.learn(table.where("doc_id < 300").select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic"))
    found = toxicity.score(table.where("doc_id >= 300"), lexicon).join(table, "doc_id").collect()
    assert sum((r["score"] >= 0.7) == bool(r["toxic"]) for r in found) >= 98
    disguised = [(1, "you BL4RG bаd"), (2, None), (3, ""), (4, "blargh xgrumfy"), (5, "a nice blarg fish")]  # the second word of 1 has a Cyrillic letter
    lexicon.exceptions.append("nice blarg")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(documents(spark, disguised), lexicon).collect()}
    assert scores[1] > scores[2] == scores[3] == scores[4] == scores[5]
    assert {r["doc_id"] for r in toxicity.remove_toxic(documents(spark, disguised), lexicon, (scores[1] + scores[2]) / 2).collect()} == {2, 3, 4, 5}
    assert not toxicity.learn(documents(spark, []), table.select("doc_id", "toxic")).weights


def test_hits_equal_plain_search_and_long_texts_take_linear_time():
    pick = random.Random(8)
    for _ in range(200):
        make = lambda n: "".join(pick.choice("ab") for _ in range(n))
        weights = {make(pick.randint(1, 4)) + pick.choice(["", "*"]): pick.random() + 0.1 for _ in range(5)}
        phrases = [f"{make(2)} {make(pick.randint(1, 3))}" for _ in range(3)]
        text = " ".join(make(pick.randint(1, 5)) for _ in range(30))
        spared = [(a, a + len(p)) for p in phrases for a in range(len(text)) if f" {text} "[a : a + len(p) + 2] == f" {p} "]
        expected, at = [], 0
        for word in text.split(" "):
            fits = [(w, len(e.rstrip("*"))) for e, w in weights.items() if word == e or e.endswith("*") and word.startswith(e[:-1])]
            if fits and not any(a <= at and at + max(fits)[1] <= b for a, b in spared):
                expected.append((at, at + max(fits)[1], max(fits)[0]))
            at += len(word) + 1
        assert toxicity.hits(toxicity._automaton(toxicity.Lexicon(weights, phrases)), text) == expected
    automaton = toxicity._automaton(toxicity.Lexicon({"blarg": 1.0}, ["nice blarg"]))
    assert toxicity.hits(automaton, "nice blarg " * 200_000) == []


def test_quality_grades_held_out_texts(spark):
    table = labelled(spark).selectExpr("doc_id", "text", "CASE WHEN grade = 0 THEN 0 WHEN toxic = 1 THEN 1 ELSE 2 END AS grade", "1 AS expected_grade")
    model = quality.fit(table.where("doc_id < 300"), 3)
    assert (np.diff(model.thresholds) >= 0).all()
    found = quality.grade(table.where("doc_id >= 300"), model).collect()
    assert sum((r["tail_probability"] >= 0.5) == (r["grade"] > 0) for r in found) >= 97
    assert all(0 <= r["expected_grade"] <= 2 for r in quality.grade(documents(spark), model).collect())
    assert quality.grade(documents(spark, []), quality.fit(table.limit(0), 3)).isEmpty()
