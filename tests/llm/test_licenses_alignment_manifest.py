"""Licence scans, token alignment and Merkle proofs against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from samples import ASCII_LOWER, documents, texts

from recordforge.llm import licenses, merkle_manifest, token_alignment
from recordforge.llm.byte_tokens import ByteTokenizer

BASE = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


# Texts made up for these tests.
STATEMENTS = [
    (1, None), (2, ""), (3, "under the MIT -- License, under\nthe mit license."), (4, "éunder the mit license"), (5, "CC BY-NC 4.0 by nc"),
    (5, "CC BY-NC 4.0 by nc"), (None, "# SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND Apache-2.0\ncode"), (6, "SPDX license identifier MIT"),
    (7, "License-Expression: GPL-2.0+ WITH Classpath-exception-2.0 or"), (8, "word " * 200_000 + "under the mit license"), (9, "under the mit"),
]


def test_base_phrases_are_counted_as_in_plain_search(spark):
    expected = []
    for doc_id, text in STATEMENTS:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(ASCII_LOWER))
        places = [(k, label) for phrase, label in BASE.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    found = licenses.scan(documents(spark, STATEMENTS), BASE)
    assert ordered(r[:6] for r in found.collect()) == ordered(expected)
    assert licenses.scan(documents(spark, []), BASE).isEmpty()


def test_tags_add_the_licences_of_their_expression(spark):
    found = {r["doc_id"]: (r["labels"], r["score"], r["usable"]) for r in licenses.scan(documents(spark, STATEMENTS), BASE).collect()}
    assert found[None] == ("apache-2,gpl-3,mit", 1.0, True) and found[6] == ("", 0.0, None)
    assert found[7] == ("gpl-2 with classpath-exception-2", 1.0, False) and found[3] == ("mit", 0.9, True) and found[5][2] is False


def test_expressions_follow_precedence_and_brackets():
    rng, names = random.Random(3), ["mit", "isc", "gpl-3", "agpl"]

    def build(depth: int) -> str:
        if not depth or rng.random() < 0.3:
            return rng.choice(names)
        left, right = build(depth - 1), build(depth - 1)
        return rng.choice([f"{left} and {right}", f"{left} OR {right}", f"({left} or {right})", f"( {left} AND {right} )"])

    for _ in range(300):
        text = build(4)
        allowed = set(rng.sample(names, 2))
        plain = re.sub(r"[a-z][a-z0-9-]+", lambda m: m[0] if m[0] in ("and", "or") else str(m[0] in allowed), text.lower())
        labels, usable = licenses.evaluate(text + " and", 0, allowed)
        assert usable == eval(plain) and labels == set(re.findall(r"mit|isc|agpl|gpl-3", text))
    assert licenses.evaluate("(((", 0, set()) == (set(), None) and licenses.evaluate("(mit and (isc", 0, {"mit"}) == ({"mit", "isc"}, False)


def test_scans_take_time_in_proportion_to_the_text():
    found = licenses.automaton(BASE, licenses.NOTICES)

    def seconds(repeats: int) -> float:
        began = time.process_time()
        licenses.scan_text(found, "license-expression: mit and under the mit license " * repeats)
        return time.process_time() - began

    seconds(1000)
    assert seconds(40_000) < 10 * seconds(10_000) + 0.5


def test_byte_tokens_equal_those_of_the_whole_tokenizer():
    from tokenizers import Tokenizer

    own, known = ByteTokenizer(tokenizer("byte_bpe_50k.json")), Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for text in [*(t for _, t in texts() if t), " " * 1_000_000, "漢字é\n\n x<|endoftext|>"]:
        for special in (False, True):
            known.encode_special_tokens = not special
            assert own.encode(text, special) == known.encode(text, add_special_tokens=False).ids


ODD_TEXTS = [(1, None), (2, ""), (3, "▁ changed"), (4, " two  spaces\n"), (5, "漢字 emoji 🎉 and\x00null"), (5, "the same id"), (6, "<s> plain </s> <0x41>"), (None, "a" * 3000)]


def test_alignment_equals_a_plain_comparison_of_ends(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    rows = ODD_TEXTS + texts()
    first, second = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    shown = {c: b for b, c in zip([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)], map(chr, [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]))}
    shown |= {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in shown.values())}

    def piece_bytes(piece: int) -> bytes:
        name = second.id_to_piece(piece)
        return bytes.fromhex(name[3:5]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    links: list[list[tuple[int, int]]] = []
    sizes = []
    for doc_id, text in rows:
        a = [(i, bytes(shown[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece_bytes(i)) for i in second.encode(text or "")]
        if not text or any(b"".join(t for _, t in kind) != b" " + text.encode() for kind in (a, b)):
            a = b = []
        ends = [dict(zip(itertools.accumulate(len(t) for _, t in kind), range(1, len(kind) + 1))) for kind in (a, b)]
        shared = sorted(ends[0].keys() & ends[1].keys())
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in shared)]
        groups = ["|".join(",".join(str(i) for i, _ in kind[p[k] : q[k]]) for k, kind in enumerate((a, b))) for p, q in zip(cuts, cuts[1:])]
        links.append([(a[p - 1][0], b[q - 1][0]) for p, q in cuts[1:]])
        sizes.append((doc_id, len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = Counter(link for own in links for link in own)
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    expected = [(i, a, b, len(own), sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own), h) for (i, a, b, h), own in zip(sizes, links)]
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    assert ordered(token_alignment.align_and_rate(documents(spark, rows), *files).collect()) == ordered(expected)
    assert all(row[1:] == (0, 0, 0, 0, 0, "") for row in expected[:3])
    assert token_alignment.align_and_rate(documents(spark, []), *files).isEmpty()


def digest(*texts_: str) -> str:
    return hashlib.sha256("".join(texts_).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and for each leaf the digests before and after it on its way up."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for k in range(len(run)):
                for leaf in below[at + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
        below = [sum(below[at : at + 3], []) for at in range(0, len(below), 3)]
        nodes = [digest(*nodes[at : at + 3]) for at in range(0, len(nodes), 3)]
    return nodes[0], paths


def test_proofs_equal_those_of_plain_trees(spark):
    groups = [None] * 4 + ["one"] + ["é"] * 10 + ["big"] * 40 + ["", "B", "z"]
    rows = [(k, g, digest(str(k)), 1, "x") for k, g in enumerate(groups)]
    rows += [rows[20], rows[20], (None, "big", digest("no id"), 1, "x")]  # repeated rows, and one without a key
    table = spark.createDataFrame(rows, "id long, tree string, leaf string, rank int, path string")
    found = merkle_manifest.prove(table, "tree", "id", "leaf").withColumns({"folded": merkle_manifest.fold(F.col("leaf"), "path"), "all": merkle_manifest.siblings("path")}).collect()
    names = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0)) for g in names}
    trees = {g: plain_tree([r[2] for r in members[g]]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    expected = [(r[0], g, trees[g][0], root, root, "".join(a + b for a, b in path + above[n])) for n, g in enumerate(names) for r, path in zip(members[g], trees[g][1])]
    assert ordered((r["id"], r["tree"], r["subroot"], r["root"], r["folded"], r["all"]) for r in found) == ordered(expected)


@pytest.mark.parametrize("n", [0, 1])
def test_proofs_of_tables_with_no_or_one_row(spark, n):
    table = spark.createDataFrame([(1, "a", digest("x"))][:n], "id long, source string, leaf string")
    found = [(r["subroot"], r["root"], r["path"]) for r in merkle_manifest.prove(table, "source", "id", "leaf").collect()]
    assert found == [(digest("x"), digest("x"), [])] * n


def test_row_digests_tell_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([(1, None), (1, ""), (None, "é:")], "a long, b string")
    found = [r[0] for r in rows.select(merkle_manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [digest("1:1-"), digest("1:10:"), digest("-3:é:")]
