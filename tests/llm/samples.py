"""Small tables for these tests; all texts are made up."""

from __future__ import annotations

import random

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = str.maketrans(UPPER, LOWER)
ITEMS = [(1, "one two three four five six seven eight nine ten eleven"), (2, "Short item"), (3, None), (4, ""), (5, "one two three four five six seven eight nine ten eleven")]


def texts(seed: int = 7) -> list[tuple[int | None, str | None]]:
    """Documents with nulls, empty and long texts, repeated rows and near copies."""
    pick = random.Random(seed)
    vocabulary = [f"w{k}é" if k % 9 == 0 else f"W{k}" for k in range(60)]
    base = [pick.choice(vocabulary) for _ in range(80)]
    out: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, " \n\t"), (3, "Word"), (4, "a b c d"), (5, "A  b\nc d"), (6, ITEMS[0][1] + " and more"), (6, "another text, same id"), (None, "no id"), (7, "<|endoftext|> x"), (7, "<|endoftext|> x"), (8, "long " * 30000), (9, "xx SHORT, item yy")]
    for k in range(40):
        words = list(base)
        for _ in range(k % 7):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        out.append((20 + k, " ".join(words[: pick.choice([6, 9, 12, 40, 80])])))
    return out


def documents(spark, rows=None):
    """The texts with columns whose names operators use themselves."""
    rows = texts() if rows is None else rows
    schema = "doc_id long, text string, length int, score double, shard int, offset string, block int, n long, digest string, word string"
    return spark.createDataFrame([(i, t, 5, 0.5, 3, "x", 1, 2, "d", "w") for i, t in rows], schema)
