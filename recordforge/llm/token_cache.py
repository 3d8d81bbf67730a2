"""Token counts from a cache keyed by digests of content and tokenizer.

A text is encoded once for each tokenizer version, however many rows and runs hold it:
counts are joined to the stored ones by digest, and only distinct misses are encoded and appended.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOADED: dict[str, object] = {}


def _encoder(model_file: str):
    if model_file not in _LOADED:
        import sentencepiece

        _LOADED[model_file] = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return _LOADED[model_file]


def _stored(spark, path: str) -> DataFrame:
    try:
        return spark.read.schema("digest binary, n_tokens long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, model_file: str, cache: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens for every row of ``docs``.

    Null text counts as empty, which has no tokens. Digests are of the text's exact bytes, since any
    other normalisation could change its count. ``cache`` is a shared folder; a part of it belongs to each
    model file's content. Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    path = f"{cache.rstrip('/')}/{hashlib.sha256(Path(model_file).read_bytes()).hexdigest()[:16]}"
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in batches:
            counts = [len(encoder.encode(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    known = _stored(spark, path)
    missing = texts.select("digest", "text").join(known, "digest", "left_anti").dropDuplicates(["digest"])
    missing.mapInArrow(encode, "digest binary, n_tokens long").write.mode("append").parquet(path)
    counts = _stored(spark, path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
