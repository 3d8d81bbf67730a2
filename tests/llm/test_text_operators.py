"""Packing, decontamination, sharding, token counts and the language model against plain Python."""

from __future__ import annotations

import collections
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from samples import ASCII_LOWER, ITEMS, documents, texts

from recordforge.llm import decontamination, ngram_lm, packing, sharding, text_arrays, token_cache


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def test_word_hashes_follow_words_across_pieces(monkeypatch):
    column = pa.array([t for _, t in texts()])
    whole, counts = text_arrays.word_hashes(column)
    words = [w for _, t in texts() for w in spaced(t)]
    assert counts.tolist() == [len(spaced(t)) for _, t in texts()]
    names = dict(zip(whole.tolist(), words))
    assert [names[h] for h in whole.tolist()] == words and len(names) == len(set(words))
    monkeypatch.setattr(text_arrays, "PIECE_BYTES", 50)
    assert (text_arrays.word_hashes(column)[0] == whole).all()


@pytest.mark.parametrize("piece", [1, 4, 7, 50])
def test_words_longer_than_a_piece_stay_whole(monkeypatch, piece):
    column = pa.array(["x" * 120, "ab " + "Qé" * 60, None, "y" * 49 + " " + "z" * 7, "", "x" * 120 + "\nend", "x" * 119])
    whole, counts = text_arrays.word_hashes(column)
    assert counts.tolist() == [1, 2, 0, 2, 0, 2, 1] and whole[0] == whole[5] != whole[7]
    monkeypatch.setattr(text_arrays, "PIECE_BYTES", piece)
    for part in (column, column[1:]):
        hashes, found = text_arrays.word_hashes(part)
        assert found.tolist() == counts[len(column) - len(part) :].tolist() and (hashes == whole[len(whole) - len(hashes) :]).all()


@pytest.mark.parametrize("rows", [texts(), [(1, " " * 1_000_000), (2, None)]])
def test_pieces_and_sequences(spark, rows):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    expected, ids = [], {}
    for doc_id, text in rows:
        own = known.encode(text or "", add_special_tokens=False).ids + [0]
        short = -len(own) % 64  # the first piece takes what is left over
        for k, at in enumerate(range(-short, len(own), 64)):
            part, at = np.array(own[max(0, at) : at + 64], "<u4").tobytes(), max(0, at)
            expected.append((doc_id, k, at, len(part) // 4, zlib.crc32(part)))
    packed = packing.pack_documents(documents(spark, rows), tokenizer("byte_bpe_50k.json"), 64).toPandas()
    assert ordered(packed[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(object).where(packed.notna(), None).itertuples(index=False)) == ordered(expected)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= 1.1 * packed["length"].sum() / 64 + 4  # one part-filled sequence for each task
    full = packing.sequences(packing.pack(packing.token_pieces(documents(spark, rows), tokenizer("byte_bpe_50k.json"), 64), 64))
    assert sum(len(r["ids"]) for r in full.collect()) == 4 * sum(e[3] for e in expected)


def test_bins_choose_the_tightest_and_close_the_fullest():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (8, 5, 6, 2)] == [(2, 0), (3, 0), (4, 0), (4, 6)]  # bin 2 was the fullest


def hit_words(text: str | None, size: int) -> tuple[int, set[int], set[int]]:
    find = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(ASCII_LOWER))
    words, hit, items = find(text), set(), set()
    for item, content in ITEMS:
        own = find(content)
        for window in {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else ():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    items.add(item)
    return len(words), hit, items


@pytest.mark.parametrize("block", [1, 500_000])
def test_contamination_by_windows(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination.find_hits, "__defaults__", (10, block))
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.contamination(documents(spark), benchmark).collect()
    expected = [(i, n, len(hit), sorted(items)) for i, t in texts() for n, hit, items in [hit_words(t, 10)]]
    assert ordered((r["doc_id"], r["n_words"], r["n_hit"], sorted(r["item_ids"] or [])) for r in found) == ordered(expected)
    assert decontamination.contamination(documents(spark), benchmark.limit(0)).where("n_hit > 0").isEmpty()


def test_removed_spans_leave_the_rest(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    left = decontamination.remove_spans(documents(spark), benchmark, drop_share=0.6)
    rows = {(r["doc_id"], r["text"]) for r in left.collect()}
    assert (9, "xx yy") in rows and not any("one two" in (t or "") for _, t in rows) and left.columns == documents(spark).columns
    assert {r for r in texts() if r[0] not in (6, 9)} <= rows


def test_shards_keep_all_rows_and_grow_into_the_new_one(spark, tmp_path):
    written = sharding.write_shards(documents(spark), str(tmp_path / "shards"), 5, bucket_bytes=2000).withColumn("grown", sharding.shard_of("doc_id", 6)).collect()
    assert ordered((r["doc_id"], r["text"]) for r in written) == ordered(texts())
    slots = collections.defaultdict(list)
    for r in written:
        slots[r["shard"]].append(r["slot"])
        assert r["grown"] in (r["shard"], 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_counts_come_from_the_cache_next_time(spark, tmp_path):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = ordered((i, len((t or "").encode()), len(known.encode(t or ""))) for i, t in texts())
    cache = str(tmp_path / "cache")
    assert ordered(token_cache.count_tokens(documents(spark), model, cache).collect()) == expected
    stored = spark.read.option("recursiveFileLookup", True).parquet(cache)
    n = stored.count()
    assert n == len({t or "" for _, t in texts()})
    assert ordered(token_cache.count_tokens(documents(spark), model, cache).collect()) == expected
    assert spark.read.option("recursiveFileLookup", True).parquet(cache).count() == n
    assert token_cache.count_tokens(documents(spark, []), model, cache).isEmpty()


def test_elias_fano_finds_what_it_holds():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 3000).astype(np.uint64))
    coded = ngram_lm.EliasFano(values)
    assert (coded.values() == values).all() and (coded.find(values) == np.arange(len(values))).all()
    others = np.setdiff1d(values + np.uint64(1), values)
    assert (coded.find(others) == -1).all() and (ngram_lm.EliasFano(values[:0]).find(values) == -1).all()


def test_trie_finds_words_and_then_what_stood_before_them():
    words, counts = np.array([5, 1 << 40, 1 << 63], np.uint64), np.array([4, 0, 9])
    pairs = np.array([3, 8, 2 << 32 | 3, 2 << 32 | 7], np.uint64)
    trie = ngram_lm.BigramTrie(words, counts, pairs, np.array([1, 3, 4, 5]), 20.0, 30.0)
    asked = np.array([5, 6, 1 << 40, 1 << 63], np.uint64)
    found = trie.gain(asked, np.array([3, 1, 1, 2]), np.array([3, 7, 8, 3, 3, 7, 8], np.uint64))
    expected = [math.log10(1 + n / (30 * (c + 1) / 20)) for n, c in [(1, 4), (0, 4), (3, 4), (0, 0), (0, 0), (5, 9), (0, 9)]]
    assert found == pytest.approx(expected, abs=trie.step)
    assert ((found == 0) == (np.array(expected) == 0)).all()


@pytest.mark.parametrize("shard_tokens", [3000, 4_000_000])
def test_language_model_scores(spark, shard_tokens):
    held = F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False))
    found = ngram_lm.score(documents(spark), held, shard_tokens=shard_tokens).collect()
    tokens = [(i, [*spaced(t), None]) for i, t in texts()]
    learned = [w for i, w in tokens if i is None or i % 4 != 1]
    one, two = collections.Counter(w for t in learned for w in t), collections.Counter(p for t in learned for p in zip([0, *t], t))
    total, size = sum(one.values()), sum(one.values()) + len(one) + 1
    expected = []
    for i, t in tokens:
        alone = [(one[w] + 1) / size for w in t]
        before = [len(learned), *(one[w] for w in t[:-1])]
        score = sum(math.log10((two[p] + 30 * a) / (b + 30)) for p, a, b in zip(zip([0, *t], t), alone, before))
        expected.append((i, len(t), sum(one[w] > 0 for w in t), total, sum(map(math.log10, alone)), score))
    for got, want in zip(ordered((r["doc_id"], *r[2:]) for r in found), ordered(expected), strict=True):
        assert got[:4] == want[:4] and got[4] == pytest.approx(want[4]) and got[5] == pytest.approx(want[5], rel=0.02, abs=0.05)
