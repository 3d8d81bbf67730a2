"""Score texts for toxicity with a weighted lexicon.

Texts are folded first, so that look-alike letters and digits put for letters read as plain letters. An Aho-Corasick
automaton then finds all lexicon entries in one pass. The weights of the hits outside exception phrases, normalised by the text's
length, give a probability. Lexicon, exceptions and scale are learned from labelled texts.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters on the left are read as those below them: Cyrillic, Greek, then digits and signs.
LOOK_ALIKES = "аеорсухіјѕԁһ" + "αεικνορτυχ" + "01345789@$"
PLAIN_FORMS = "aeopcyxijsdh" + "aeikvoptux" + "oieastbgas"
FOLD = str.maketrans(LOOK_ALIKES, PLAIN_FORMS, "­​‌‍⁠﻿") | {0xFF41 + i: 97 + i for i in range(26)}
STEMS = range(4, 8)


@dataclass
class Lexicon:
    """Folded entries and weights; one that ends in * fits any word that starts so. p = sigmoid(slope * hits + base)."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    base: float = -3.0


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


def folded_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in fold(text)).split()


def _automaton(lexicon: Lexicon):
    import ahocorasick

    found = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        word = entry.rstrip("*")
        old = found.get(word, (0, 0.0, 0.0))
        found.add_word(word, (len(word), *((old[1], weight) if entry.endswith("*") else (weight, old[2]))))
    for phrase in lexicon.exceptions:
        found.add_word(phrase, (len(phrase), None, None))
    found.make_automaton()
    return found


def hits(automaton, text: str) -> list[tuple[int, int, float]]:
    """(start, end, weight) of the entries in a folded text: the weightiest at each word, none in exception phrases."""
    best: dict[int, tuple[int, float]] = {}
    spared: list[tuple[int, int]] = []
    for last, (length, whole, stem) in automaton.iter(text):
        start, end = last + 1 - length, last + 1
        if start and text[start - 1].isalnum():
            continue
        closed = end == len(text) or not text[end].isalnum()
        if whole is None:
            if closed:
                spared.append((start, end))
            continue
        weight = max(whole if closed else 0.0, stem)
        if weight > best.get(start, (0, 0.0))[1]:
            best[start] = (end, weight)
    found, spared, k, reach = [], sorted(spared), 0, 0
    for start, (end, weight) in sorted(best.items()):
        while k < len(spared) and spared[k][0] <= start:
            reach = max(reach, spared[k][1])  # the farthest end of phrases that begin up to here
            k += 1
        if end > reach:
            found.append((start, end, weight))
    return found


def strength(automaton, text: str | None) -> float:
    """Weights found in a text over the logarithm of its number of words; 0 for null and empty texts."""
    if not text:
        return 0.0
    folded = fold(text)
    found = hits(automaton, folded) if len(automaton) else []
    return sum(w for _, _, w in found) / (1 + math.log10(1 + folded.count(" "))) if found else 0.0


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 8000, max_entries: int = 5000, least_support: int = 6, least_weight: float = 1.2) -> Lexicon:
    """A lexicon from at most ``per_class`` labelled documents of each class, chosen by hash.

    An entry is a word, or a start of words, that is far likelier in positive texts. It needs ``least_support``
    different words before it, so the words of one much-copied text don't enter.
    """
    picked = [labels.where(F.col(label) == c).select("doc_id", F.col(label).cast("int").alias("label")).distinct().orderBy(F.xxhash64("doc_id")).limit(per_class) for c in (0, 1)]
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id").select("text", "label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])  # texts of either class, bits of the words before
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = folded_words(text or "")
                pairs = dict(zip(words[::-1], ["", *words][-2::-1])) if words else {}
                terms: dict[str, int] = defaultdict(int)
                for word, before in pairs.items():
                    bit = 1 << (sum(before.encode()) * 40503 >> 4 & 63)
                    for term in (word, *(word[:n] + "*" for n in STEMS if n <= len(word))):
                        terms[term] |= bit
                for term, bits in terms.items():
                    c = seen[term]
                    c[toxic] += 1
                    c[2] |= bits * toxic
                if len(seen) > 100_000:
                    yield counted(seen)
                    seen.clear()
        if seen:
            yield counted(seen)

    def counted(seen: dict[str, list[int]]) -> pa.RecordBatch:
        rows = [(t, a, b, bits - (1 << 64) if bits >> 63 else bits) for t, (a, b, bits) in seen.items()]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["term", "clean", "toxic", "bits"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    counts = sample.mapInArrow(count, "term string, clean long, toxic long, bits long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.bit_count(F.bit_or("bits")).alias("support"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    n, share = F.col("toxic") + F.col("clean"), toxic / max(1, clean + toxic)
    parts = ((F.col("toxic"), n * share), (F.col("clean"), n * (1 - share)))
    likelihood_ratio = sum(2 * F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0) for seen, expected in parts)
    chosen = counts.withColumn("weight", weight).where((F.col("support") >= least_support) & (F.col("weight") >= least_weight) & (likelihood_ratio >= 25))
    top = {r["term"]: (r["toxic"], r["weight"]) for r in chosen.orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term").limit(max_entries).collect()}
    lexicon = Lexicon({t: w for t, (n, w) in top.items() if not _covered(t, n, top)})
    lexicon.exceptions = _exceptions(sample, lexicon)
    _scale(sample, lexicon)
    return lexicon


def _covered(term: str, n: int, top: dict[str, tuple[int, float]]) -> bool:
    """Whether a start of the term is as telling and found in more texts, or the term is a start of little but one longer entry."""
    word = term.rstrip("*")
    shorter = any((s := word[:k] + "*") != term and s in top and top[s][0] > 1.2 * n for k in STEMS if k <= len(word))
    longer = term.endswith("*") and any(t != term and t.startswith(word) and m >= 0.85 * n and (len(t) > len(term) or not t.endswith("*")) for t, (m, _) in top.items())
    return shorter or longer


def _exceptions(sample: DataFrame, lexicon: Lexicon, least: int = 5) -> list[str]:
    """Two-word phrases around entries that ``least`` clean texts, and hardly any toxic ones, hold."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon)
        for batch in batches:
            out: list[tuple[str, int]] = []
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                folded = fold(text or "")
                around = set()
                for start, end, _ in hits(automaton, folded) if len(automaton) else []:
                    before, after = folded[max(0, start - 40) : start], folded[start : end + 40].split(" ")
                    if before.endswith(" ") and before.strip():
                        around.add(f"{before.split()[-1]} {after[0]}")
                    if len(after) > 2:
                        around.add(" ".join(after[:2]))
                out += [(p, toxic) for p in around]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in out], pa.string()), pa.array([t for _, t in out], pa.int32())], ["phrase", "toxic"])

    found = sample.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    return [r["phrase"] for r in found.where((F.col("n") >= least) & (F.col("toxic") * 10 <= F.col("n"))).orderBy(F.desc("n"), "phrase").limit(1000).collect()]


def _scale(sample: DataFrame, lexicon: Lexicon) -> None:
    """Fit slope and base to the bounded sample by Newton steps, held back a little where the classes separate."""
    rows = strengths(sample.select(F.col("label").alias("doc_id"), "text"), lexicon).collect()
    x, y = np.array([r["strength"] for r in rows]), np.array([r["doc_id"] for r in rows])
    if len(set(y.tolist())) < 2:
        return
    a, share = np.column_stack([x, np.ones_like(x)]), np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())) * len(y)
    w = np.array([1.0, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (share * p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2), a.T @ (share * (p - y)) + 0.01 * w)
        w -= np.clip(step, -2, 2)
    lexicon.slope, lexicon.base = max(0.0, float(w[0])), float(w[1])


def strengths(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon)
        for batch in batches:
            found = [strength(automaton, t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "strength"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, strength double")


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1) for every row; texts without hits, also null and empty ones, get the lowest score.

    Repeated rows each get their score; columns other than doc_id and text are ignored.
    """
    return strengths(docs, lexicon).select("doc_id", (1 / (1 + F.exp(-(F.col("strength") * lexicon.slope + lexicon.base)))).alias("score"))


def remove_toxic(docs: DataFrame, lexicon: Lexicon, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, least = _automaton(lexicon), math.log(limit / (1 - limit))
        for batch in batches:
            yield batch.filter(pa.array([strength(automaton, t.as_py()) * lexicon.slope + lexicon.base < least for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
