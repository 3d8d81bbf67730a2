"""From raw documents to packed training sequences.

``run`` applies the stages in turn to a folder's ``documents``. Every stage's result is written to the
shared folder and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordforge.llm import decontamination, jaccard_join, packing, quality, queries, toxicity
from recordforge.llm.text_arrays import in_small_batches
from recordforge.session import cut_lineage


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labels finds toxic."""
    docs = in_small_batches(docs)
    return toxicity.remove_toxic(docs, toxicity.learn(docs, queries.table(spark, folder, "labels")))


def without_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably of the lowest grade; doubtful ones stay."""
    graded = quality.grade(in_small_batches(docs), quality.fit(queries.rated_documents(spark, folder), 3))
    return graded.where("tail_probability >= 0.25").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(in_small_batches(docs))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of documents, and drop documents that are mostly such passages."""
    return decontamination.remove_spans(docs, queries.table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a sequence of 2048."""
    return packing.pack(packing.token_pieces(in_small_batches(docs), queries.tokenizer_file("byte_bpe_50k.json"), 2048), 2048)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_poor),
    ("near copies", without_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = queries.table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
