"""Score texts with a bigram language model held in Elias-Fano tries.

The model is learned from all training texts and its size follows theirs, so it is dealt over shards by a bigram's second
word. A shard is a trie with words on the first level and, under each, the words seen before it. Both levels are
rising sequences in Elias-Fano form, and each word's pointer into the second is one too; smoothed probabilities are quantised to a byte.

With u before w, p(w|u) = (count(u,w) + m p(w)) / (count(u) + m). Its logarithm is a sum of three terms:
log p(w), log(m / (count(u) + m)) and log(1 + count(u,w) / (m p(w))). Each needs the counts of one word or of
one pair only, so each shard scores its own share of every text and the shares add up.
"""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge.llm.text_arrays import slices, word_hashes
from recordforge.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START, END = np.uint64(1), np.uint64(2)  # what stands before the first word and after the last
TRAINED = 1 << 15  # in a row's number: its text is a training text


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in a nameless temporary file, mapped into memory."""
    if not array.nbytes:
        return array
    with tempfile.TemporaryFile() as f:
        array.tofile(f)
        f.flush()
        return np.memmap(f, array.dtype, "r", shape=array.shape)


class EliasFano:
    """A rising uint64 sequence in about 2 + log2(largest / length) bits a value."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.low_bits = max(0, (int(values[-1]) // self.n).bit_length() - 1) if self.n else 0
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.buckets = int(high[-1]) + 1 if self.n else 0
        unary = np.zeros(self.n + self.buckets, np.uint8)
        unary[high + np.arange(self.n)] = 1
        self.high = mapped(np.packbits(unary))
        b, low = self.low_bits, values & np.uint64((1 << self.low_bits) - 1)
        at = np.arange(self.n, dtype=np.uint64) * np.uint64(b)
        words, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        packed = np.zeros(self.n * b // 64 + 2, np.uint64)
        if b:
            np.bitwise_or.at(packed, words, low << shift)
            over = shift + np.uint64(b) > 64
            np.bitwise_or.at(packed, words[over] + 1, low[over] >> (np.uint64(64) - shift[over]))
        self.low = mapped(packed)

    def _low(self, i: np.ndarray) -> np.ndarray:
        b = self.low_bits
        if not b:
            return np.zeros(len(i), np.uint64)
        at = i.astype(np.uint64) * np.uint64(b)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        rest = np.where(shift > 0, self.low[word + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        return ((self.low[word] >> shift) | rest) & np.uint64((1 << b) - 1)

    def _bucket_ends(self) -> np.ndarray:
        """How many values lie in each bucket or before it."""
        gaps = np.flatnonzero(np.unpackbits(self.high, count=self.n + self.buckets) == 0)
        return np.concatenate([[0], gaps - np.arange(len(gaps))])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.n + self.buckets))
        i = np.arange(self.n)
        return ((ones - i).astype(np.uint64) << np.uint64(self.low_bits)) | self._low(i)

    def find(self, keys: np.ndarray, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Each key's place in the sequence, or -1; only places from its ``start`` to before its ``end`` are searched, if given."""
        if not self.n:
            return np.full(len(keys), -1)
        ends, bucket = self._bucket_ends(), (keys >> np.uint64(self.low_bits)).astype(np.int64)
        inside = bucket < self.buckets
        bucket = np.where(inside, bucket, 0)
        low, high = ends[bucket], np.where(inside, ends[bucket + 1], 0)
        if start is not None:
            low, high = np.maximum(low, start), np.minimum(high, end)
        stop, want = high.copy(), keys & np.uint64((1 << self.low_bits) - 1)
        while (live := np.flatnonzero(low < high)).size:  # the first value that is not smaller
            middle = (low[live] + high[live]) >> 1
            smaller = self._low(middle) < want[live]
            low[live[smaller]] = middle[smaller] + 1
            high[live[~smaller]] = middle[~smaller]
        there = low < stop
        there[there] = self._low(low[there]) == want[there]
        return np.where(there, low, -1)


class BigramTrie:
    """Words, and under each the fingerprints of words before it with a quantised gain over the word's own probability."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, total: float, mass: float):
        """``pairs`` are rising (place of the word << 32 | fingerprint before it)."""
        parent = (pairs >> np.uint64(32)).astype(np.int64)
        gain = np.log10(1 + pair_counts / (mass * (counts[parent] + 1) / total))
        self.step = float(gain.max()) / 255 if len(gain) else 1.0
        self.words, self.before = EliasFano(words), EliasFano(pairs)
        self.pointers = EliasFano(np.searchsorted(parent, np.arange(len(words) + 1)).astype(np.uint64))
        self.gains = mapped(np.round(gain / max(self.step, 1e-12)).astype(np.uint8))

    def gain(self, words: np.ndarray, asked: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 of p(word | before) over what the word alone gives; 0 if never seen together.

        Each of ``words`` is looked up once, and then as many fingerprints of ``before`` as ``asked`` says among the words seen before it.
        """
        if not len(self.gains):
            return np.zeros(len(before))
        place, pointers = self.words.find(words), self.pointers.values().astype(np.int64)
        start, end = np.where(place >= 0, pointers[place], 0), np.where(place >= 0, pointers[place + 1], 0)
        keys = np.repeat(np.maximum(place, 0).astype(np.uint64) << np.uint64(32), asked) | before
        at = self.before.find(keys, np.repeat(start, asked), np.repeat(end, asked))
        return np.where(at >= 0, self.gains[np.maximum(at, 0)] * self.step, 0.0)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens with the end of each text, what stands before each, their rows, and tokens per row."""
    h, counts = word_hashes(column)
    ends = np.cumsum(counts)
    token = np.insert(h, ends, END)
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[np.concatenate([[0], (ends + np.arange(1, len(ends) + 1))[:-1]])] = START
    return token, before, np.repeat(np.arange(len(counts)), counts + 1), counts + 1


def vocabulary(texts: DataFrame, most: int = 1 << 21) -> DataFrame:
    """(word, n) of all training tokens in ``texts`` (doc_id, text, held_out); tasks add up before rows are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch.filter(pc.invert(batch.column(2))), 1):
                own, m = np.unique(_tokens(part.column(1))[0], return_counts=True)
                words, back = np.unique(np.concatenate([words, own]), return_inverse=True)
                n = np.bincount(back, np.concatenate([n, m]), len(words)).astype(np.int64)
                if len(words) > most:
                    yield from rows(words, n)
                    words, n = words[:0], n[:0]
        yield from rows(words, n)

    def rows(words: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(words), 1 << 17):
            yield pa.RecordBatch.from_arrays([pa.array(words[at : at + (1 << 17)].view(np.int64)), pa.array(n[at : at + (1 << 17)])], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, held_out: Column, mass: float = 30.0, shard_tokens: int = 4_000_000) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score for every row of ``docs``.

    Rows for which ``held_out`` is true are scored but not learned from. Null and empty texts have one token, the end. Scores are log10
    probabilities: the base's by word counts with one added, the model's as above with ``mass`` as m. Columns other than doc_id and text, and
    those that ``held_out`` reads, are ignored. Words of more tokens than a shard should hold are split by what stands before them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = cut_lineage(vocabulary(texts))
    total, distinct, trained = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.max(F.when(F.col("word") == int(END), F.col("n"))), F.lit(0))).first()
    words = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) / 5 + 1)).first()[0] or 0
    shards = max(1, int(words // shard_tokens) + 1)
    often = np.array(sorted((r["word"] & (1 << 64) - 1, r["n"]) for r in counts.where(F.col("n") > shard_tokens // 8).collect()), np.uint64).reshape(-1, 2)  # at most 8 for each shard
    shared = docs.sparkSession.sparkContext.broadcast(often)
    size = float(total + distinct + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, number = shared.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 1):
                token, before, row, n = _tokens(part.column(1))
                held = np.asarray(part.column(2).to_numpy(zero_copy_only=False), bool)
                fingerprint = (before >> np.uint64(20)).astype(np.uint32)
                shard = ((token >> np.uint64(24)) % np.uint64(shards)).astype(np.int64)
                if len(hot):
                    at = np.minimum(np.searchsorted(hot[:, 0], token), len(hot) - 1)
                    ways = np.where(hot[at, 0] == token, hot[at, 1] // np.uint64(shard_tokens // 8) + np.uint64(1), np.uint64(1)).astype(np.int64)
                    shard = (shard + fingerprint % ways) % shards
                order = np.lexsort((fingerprint, token, shard))
                token, fingerprint, shard = token[order], fingerprint[order], shard[order]
                rows = (row + np.where(held, 0, TRAINED)[row]).astype(np.uint16)[order]
                cuts = np.searchsorted(shard, np.arange(shards + 1))
                out = []
                for k in np.flatnonzero(np.diff(cuts)):
                    a, b = cuts[k], cuts[k + 1]
                    first = np.flatnonzero(np.concatenate([[True], token[a + 1 : b] != token[a : b - 1]]))
                    out.append((int(k), number, token[a + first].tobytes(), np.diff(np.append(first, b - a)).astype(np.uint32).tobytes(), fingerprint[a:b].tobytes(), rows[a:b].tobytes(), None))
                ids = part.column(0)
                about = pa.record_batch([ids, pa.array(held), pa.array(n.astype(np.int64))], names=["doc_id", "held_out", "n_tokens"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, about.schema) as writer:
                    writer.write_batch(about)
                out.append((-1 - number % 1009, number, None, None, None, None, sink.getvalue().to_pybytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int64(), *[pa.binary()] * 5])], ["shard", "part", "words", "runs", "before", "rows", "about"])
                number += 1

    def weigh(group: pa.Table) -> pa.Table:
        """Build the shard's trie from its training pairs and score its share of every text."""
        if group["shard"][0].as_py() < 0:
            return pa.table({"part": group["part"], "about": group["about"], "rows": pa.nulls(len(group), pa.binary()), "sums": pa.nulls(len(group), pa.binary())})
        column = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in group[name]]
        own, runs, before, rows = column("words", np.uint64), column("runs", np.uint32), column("before", np.uint32), column("rows", np.uint16)
        lengths = [len(b) for b in before]
        words, place = np.unique(np.concatenate(own), return_inverse=True)
        place = np.repeat(place, np.concatenate(runs)).astype(np.uint64)
        key = place << np.uint64(32) | np.concatenate(before)
        row = np.concatenate(rows)
        learned = row >= TRAINED
        count = np.bincount(place[learned].astype(np.int64), minlength=len(words))
        hot = shared.value
        if len(hot):
            at = np.minimum(np.searchsorted(hot[:, 0], words), len(hot) - 1)
            count = np.where(hot[at, 0] == words, hot[at, 1].astype(np.int64), count)
        trie = BigramTrie(words, count, *np.unique(key[learned], return_counts=True), size, mass)
        asked, back = np.unique(key, return_inverse=True)
        gain = trie.gain(words, np.bincount((asked >> np.uint64(32)).astype(np.int64), minlength=len(words)), asked & np.uint64(0xFFFFFFFF))[back]
        alone, known = np.log10(count + 1.0), count > 0
        held_back = np.where(words == END, 0.0, np.log10(mass / (count + mass)))  # nothing follows an end
        at = place.astype(np.int64)
        out, start = [], 0
        for n in lengths:
            here, r = at[start : start + n], row[start : start + n] & np.uint16(TRAINED - 1)
            each = np.bincount(r)
            there = np.flatnonzero(each)
            sums = [np.bincount(r, w, len(each))[there] for w in (alone[here], gain[start : start + n] + held_back[here], known[here])]
            out.append((there.astype(np.uint16).tobytes(), sums[0].tobytes() + sums[1].astype(np.float32).tobytes() + sums[2].astype(np.uint32).tobytes()))
            start += n
        return pa.table({"part": group["part"], "about": pa.nulls(len(group), pa.binary()), "rows": pa.array([r for r, _ in out], pa.binary()), "sums": pa.array([s for _, s in out], pa.binary())})

    def add_up(group: pa.Table) -> pa.Table:
        about = next(x for x in group["about"] if x.is_valid)
        texts = pa.ipc.open_stream(about.as_buffer()).read_all()
        base, model, known = np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for rows, sums in zip(group["rows"], group["sums"]):
            if rows.is_valid:
                r, raw = np.frombuffer(rows.as_buffer(), np.uint16), sums.as_py()
                base[r] += np.frombuffer(raw, np.float64, len(r))
                model[r] += np.frombuffer(raw, np.float32, len(r), 8 * len(r))
                known[r] += np.frombuffer(raw, np.uint32, len(r), 12 * len(r))
        base -= texts["n_tokens"].to_numpy() * np.log10(size)
        model += base + np.log10(mass / (trained + mass))
        return texts.append_column("n_known", pa.array(known)).append_column("train_tokens", pa.array(np.full(len(texts), total, np.int64))).append_column("base_score", pa.array(base)).append_column("score", pa.array(model))

    dealt = texts.mapInArrow(deal, "shard long, part long, words binary, runs binary, before binary, rows binary, about binary")
    weighed = dealt.groupBy("shard").applyInArrow(weigh, "part long, about binary, rows binary, sums binary")
    return weighed.groupBy("part").applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
