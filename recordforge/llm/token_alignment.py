"""Align the tokens of two tokenizers over the same texts.

Tokens of either kind that overlap belong together. Every token points to the one farthest to the right that it overlaps, and
pointers are doubled for all tokens at once until each one leads to the last token of its group. The two tokens that end a group are
linked; links are counted over the whole corpus, which tells how usual each one is.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge.llm.byte_tokens import ByteTokenizer
from recordforge.llm.text_arrays import slices
from recordforge.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For the tokens of a, then of b, the number of their group's last token of b.

    Both arrays hold where tokens end in one text, so they rise and share their last value.
    """
    ends, own = np.concatenate([ends_a, ends_b]), np.arange(len(ends_a) + len(ends_b))
    # The token of the other kind that holds a token's last byte is the farthest that it overlaps.
    across = np.concatenate([np.searchsorted(ends_b, ends_a) + len(ends_a), np.searchsorted(ends_a, ends_b)])
    farther = (ends[across] > ends) | ((ends[across] == ends) & (own < len(ends_a)))
    pointer = np.where(farther, across, own)
    while (pointer != (doubled := pointer[pointer])).any():
        pointer = doubled
    return pointer


class Aligner:
    """Both tokenizers with their tokens' bytes and numbers."""

    def __init__(self, bytes_file: str, pieces_file: str):
        import sentencepiece

        self.a, self.b = ByteTokenizer(bytes_file), sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.bytes_a = dict(zip(self.a.ids.values(), self.a.ids))
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        size = max(self.bytes_a) + 1
        self.length_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(size)])
        self.length_b = np.array([len(b) for b in self.bytes_b])
        self.written = np.array([f"{i}{sign}" for n, signs in ((size, ",|"), (len(pieces), ",;")) for sign in signs for i in range(n)], object)

    def align(self, text: str) -> tuple[int, int, np.ndarray, str]:
        """Numbers of tokens of both kinds, links (id of a times 2 ** 32, plus id of b), and the digest of all groups."""
        ids_a, ids_b = self.a.encode(" " + text) if text else [], self.b.encode(text) if text else []
        whole = b" " + text.encode()
        if not text or b"".join(map(self.bytes_a.__getitem__, ids_a)) != whole or b"".join(map(self.bytes_b.__getitem__, ids_b)) != whole:
            return 0, 0, np.zeros(0, np.int64), ""
        a, b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        group = last_of_group(ends_a, ends_b)
        last_b = np.flatnonzero(group[len(a) :] == np.arange(len(a), len(group)))
        last_a = np.searchsorted(ends_a, ends_b[last_b])
        places = [a.copy(), b + 2 * len(self.length_a)]
        places[0][last_a] += len(self.length_a)
        places[1][last_b] += len(self.length_b)
        order = np.argsort(2 * group + (np.arange(len(group)) >= len(a)), kind="stable")
        groups = "".join(self.written[np.concatenate(places)[order]].tolist())[:-1]
        return len(a), len(b), a[last_a] << 32 | b[last_b], hashlib.sha256(groups.encode()).hexdigest()


def align(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """doc_id, n_a, n_b, links and groups_sha256 for every row of ``docs``.

    Kind a reads a space and the text with the byte-level tokenizer, kind b the text with the one of pieces, which adds
    the space itself. Texts that are null, empty or changed by either tokenizer have no tokens, no links and an empty digest. Repeated
    rows each get theirs; columns other than doc_id and text are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Aligner(bytes_file, pieces_file)
        for batch in batches:
            for part in slices(batch, 1):
                n_a, n_b, links, digests = zip(*(both.align(t.as_py() or "") for t in part.column(1)))
                ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                columns = [part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(links)), pa.array(digests)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "links", "groups_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, "doc_id long, n_a long, n_b long, links array<long>, groups_sha256 string")


def align_and_rate(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """``align`` with each text's links rated by how often the whole corpus holds them.

    Adds n_links, n_best (links that no other link of their b is more frequent than) and count_sum in place of ``links``.
    The counts go to every task: one of two linked tokens ends with the other's bytes, so there are at most as many different
    links as the two vocabularies have bytes, about half a million.
    """
    aligned = cut_lineage(align(docs, bytes_file, pieces_file))
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").count().orderBy("link").toArrow()
    link, count = counted["link"].to_numpy(), counted["count"].to_numpy()
    most = np.zeros(int((link & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, link & 0xFFFFFFFF, count)
    known = docs.sparkSession.sparkContext.broadcast((link, count, count == most[link & 0xFFFFFFFF]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = known.value
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, len(whole), 256)):  # lookups take several times the links' space
            links = batch.column(3)
            at = np.searchsorted(link, links.flatten().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(v)]) for v in (best[at], count[at])]
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            n_best, count_sum = (np.diff(s[ends]) for s in sums)
            columns = [*batch.columns[:3], np.diff(ends), n_best, count_sum, batch.column(4)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(rate, "doc_id long, n_a long, n_b long, n_links long, n_best long, count_sum long, groups_sha256 string")
