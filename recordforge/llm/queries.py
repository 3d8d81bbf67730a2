"""The operators of this subpackage applied to a folder of tables.

Each function takes (spark, tables_folder) and returns one row per document, page or
neighbour, with digests in place of texts and ids. Tokenizer files are read from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm import decontamination, jaccard_join, licenses, merkle_manifest, neighbours, ngram_lm, packing, quality, sharding, token_alignment, token_cache, toxicity, url_filter
from recordforge.session import cut_lineage, work_dir

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 2048)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, by windows of ten words."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)
    items = F.coalesce("item_ids", F.array().cast("array<bigint>"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every crawled page by URL rules and aliases."""
    return url_filter.judge(table(spark, folder, "pages"), URL_RULES)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 24 shards and report where each one lies."""
    written = sharding.write_shards(table(spark, folder, "documents").select("doc_id", "text"), work_dir(spark, "shards", folder), 24)
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), sharding.shard_of("doc_id", 25).alias("grown_shard"),
    )


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, from the cache of earlier runs over this folder where it has them."""
    counts = token_cache.count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), work_dir(spark, "token-counts", folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept from training, by its id alone."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus == remainder


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents by a lexicon learned from two thirds of the labels."""
    docs = table(spark, folder, "documents")
    lexicon = toxicity.learn(docs, table(spark, folder, "labels").where(~held_out(3, 1)))
    return toxicity.score(docs, lexicon).select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with their grade: 0 poor, 1 good but toxic, 2 good; held-out ones are left out."""
    labels = table(spark, folder, "labels").where(~held_out(3, 1)).where("quality IS NOT NULL")
    graded = labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"), F.xxhash64("doc_id", F.lit(8)).alias("h"))
    picked = [graded.where(F.col("grade") == g).distinct().orderBy("h").limit(1500) for g in range(3)]
    return table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(picked[0].unionAll(picked[1]).unionAll(picked[2])), "doc_id").select("text", "grade")


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of all documents, and the probability that they are good."""
    model = quality.fit(rated_documents(spark, folder), 3)
    graded = quality.grade(table(spark, folder, "documents").select("doc_id", "text"), model)
    return graded.select("doc_id", held_out(3, 1).alias("held_out"), "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("selected"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probabilities of all documents by a bigram model learned from six sevenths of them."""
    return ngram_lm.score(table(spark, folder, "documents"), held_out(7, 2))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 % or more."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"))


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that all documents state, and whether they allow any use."""
    return licenses.scan(table(spark, folder, "documents"), LICENSE_PHRASES)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the piece tokenizer line up in all documents."""
    found = token_alignment.align_and_rate(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.withColumn("n_groups", F.col("n_links"))  # the last tokens of a group are linked, no others


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof against the corpus's root digest, and what it says of copies that lost their line breaks.

    Copies are made of the documents whose id has an even CRC-32.
    """
    docs, unfolded = table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars"]
    changed = F.when(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", *(merkle_manifest.row_digest(*map(F.col, unfolded), t).alias(name) for t, name in ((F.col("text"), "leaf"), (changed, "copy"))))
    proven = merkle_manifest.prove(cut_lineage(rows), "source", "doc_id", "leaf").withColumn("folded_root", merkle_manifest.fold(F.col("copy"), "path"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.digest(merkle_manifest.siblings("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
