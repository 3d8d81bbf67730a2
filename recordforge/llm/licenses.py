"""Find the licences that texts state, in notices and in identifier tags.

One Aho-Corasick pass over a text's words finds notice phrases and tags, whatever stands between the words. The licence expression
after a tag, such as ``(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0``, is evaluated by a shunting-yard parser.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words of well-known notices and the labels of their licences.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
}
# Words of tags that an identifier or expression follows after a colon.
TAGS = ("spdx license identifier", "license expression")
# Labels of licences that allow any use.
PERMISSIVE = frozenset({"mit", "apache-2", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "cc0", "cc-by", "public-domain", "unlicense"})

# Letters of either case, digits and all bytes beyond ASCII are parts of words.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
TOKEN = re.compile(r"[ \t]*([A-Za-z0-9.+-]+|[()])")
BINDS = {"or": 1, "and": 2, "with": 3}


def label_of(identifier: str) -> str:
    """The label of a licence identifier; versions that end in .0 and "or later" don't tell licences apart."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-[\d.]+$", "", name) if name.startswith("cc") else name.removesuffix(".0")


def evaluate(text: str, start: int, allowed: Collection[str]) -> tuple[set[str], bool | None]:
    """The licences that the expression at ``start`` names, and whether ``allowed`` ones satisfy it; None without any.

    It ends at the first word or sign that can't follow. Brackets still open there are closed; an operator
    without its right side is ignored.
    """
    labels: set[str] = set()
    values: list[tuple[str | None, bool]] = []  # a licence has a label, a combination has none
    waiting: list[str] = []  # operators and open brackets

    def combine() -> None:
        sign, (right, b), (left, a) = waiting.pop(), values.pop(), values.pop()
        if sign == "with":
            both = f"{left} with {right}" if left and right else left
            values.append((both, a or both in allowed))
        else:
            labels.update(label for label in (left, right) if label)
            values.append((None, a and b if sign == "and" else a or b))

    def close_bracket() -> None:
        while waiting and waiting[-1] != "(":
            combine()
        if waiting:
            waiting.pop()

    complete = False  # whether the last token ended a licence or bracket
    while found := TOKEN.match(text, start):
        token, start = found[1].lower(), found.end()
        if complete and token in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[token]:
                combine()
            waiting.append(token)
            complete = False
        elif complete and token == ")" and "(" in waiting:
            close_bracket()
        elif not complete and token == "(":
            waiting.append(token)
        elif not complete and token != ")" and token not in BINDS:
            values.append((label_of(token), label_of(token) in allowed))
            complete = True
        else:
            break
    if not complete:
        while waiting and waiting[-1] == "(":
            waiting.pop()
        del waiting[-1:]
    while waiting:
        close_bracket()
    return labels | {label for label, _ in values if label}, values[0][1] if values else None


def automaton(base: Mapping[str, str], notices: Mapping[str, str]):
    """Finds the words of phrases and tags; a hit gives (phrase, label, whether it is a base one); tags have no label."""
    import ahocorasick

    found = ahocorasick.Automaton()
    known = {tag: (None, False) for tag in TAGS} | {p: (label, False) for p, label in notices.items()} | {p: (label, True) for p, label in base.items()}
    for phrase, (label, is_base) in known.items():
        key = f" {phrase} ".encode().decode("latin-1")
        found.add_word(key, (len(key), label, is_base))
    found.make_automaton()
    return found


def scan_text(found, text: str, allowed: Collection[str] = PERMISSIVE) -> dict:
    """What a text states: number of words, starts of base phrases, labels, and whether every statement allows use."""
    raw = text.encode()
    plain = np.frombuffer(b" " + raw.translate(PLAIN) + b" ", np.uint8)
    kept = plain != 32
    kept[1:] |= kept[:-1]  # one space after each word
    kept[0] = True
    kept = np.flatnonzero(kept)
    words = plain[kept]
    gaps = np.flatnonzero(words == 32)
    starts, base, labels, usable, tagged, letters = [], set(), set(), [], False, ""
    for last, (length, label, is_base) in found.iter(words.tobytes().decode("latin-1")):
        if label is None:
            after = int(kept[last]) - 1  # where the tag ends in ``raw``, which has no space before it
            if raw[after : after + 1] != b":":
                continue
            letters = letters or raw.decode("latin-1")
            stated, fits = evaluate(letters, after + 1, allowed)
            if fits is None:
                continue
            tagged = True
            labels |= stated
            usable.append(fits)
            continue
        labels.add(label)
        usable.append(label in allowed)
        if is_base:
            base.add(label)
            starts.append(int(np.searchsorted(gaps, last + 1 - length)))
    return {
        "n_words": len(gaps) - 1, "n_base": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
        "score": 1.0 if tagged else 0.9 if labels else 0.0, "usable": all(usable) if usable else None,
    }


def scan(docs: DataFrame, base: Mapping[str, str], notices: Mapping[str, str] = NOTICES, allowed: Collection[str] = PERMISSIVE) -> DataFrame:
    """One row of ``scan_text`` for every row of ``docs``, with its doc_id.

    ``base`` and ``notices`` map words of phrases to labels; only places of ``base`` are counted. Letters A-Z count as
    a-z, and anything but letters, digits and bytes beyond ASCII may stand between words. ``score`` is 1 where a tag names
    the licence, 0.9 where only notices do, else 0. ``usable`` is null without any licence, else whether all of them are, or offer a
    choice of, ``allowed`` ones. Null text is empty, which has no words and empty labels. Repeated rows each get theirs; columns other
    than doc_id and text are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(base, notices)
        for batch in batches:
            rows = [{"doc_id": i.as_py()} | scan_text(found, t.as_py() or "", allowed) for i, t in zip(*batch.columns)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "usable": pa.bool_()}
    schema = pa.schema({"doc_id": pa.int64()} | kinds)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, usable boolean"
    )
