"""Queries over the stored corpus tables: functions of a session and the tables' folder."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    byte_merges,
    host_reputation,
    language,
    main_text,
    merkle,
    near_duplicates,
    packing,
    phrases,
    private_data,
    quality,
    sentence_pieces,
    vector_search,
)
from salesmart.llm import training_order as training_order_files
from salesmart.session import scratch_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.learn_languages(documents.where(~held_out))
    found = language.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of every document and what the standard policy decides."""
    ledger = quality.judge(quality.measure(_table(spark, folder, "documents").select("doc_id", "text")))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.STANDARD).alias("kept"),
        "failures", "n_lines", "n_exclamations", "n_capitals",
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they give back its text; null for a null text."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    pieces = sentence_pieces.encode_texts(documents, decoded="decoded")
    restored = (F.col("decoded") == F.col("text")).alias("restored")
    return pieces.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", restored)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, similar=90)


#: Hosts and paths with a fixed verdict.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by rules and by the reputation of its host.

    The number in a page's path names the document it shows; where that document
    has labels, the page counts as an outcome for its host.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    shown = F.regexp_extract("url", r"://[^/?#]*/(?:[^/?#]*/)*([0-9]{1,18})(?:[/.?#]|$)", 1)
    labels = _table(spark, folder, "labels").select(
        F.col("doc_id").cast("string").alias("shown"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    outcomes = pages.select("url", shown.alias("shown")).join(labels, "shown").select("url", "bad")
    judged = host_reputation.judge_urls(pages, outcomes, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_rate_bound")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document: counts by kind and all spans."""
    found = private_data.find_private_data(_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in private_data.PATTERNS]
    by_rule = F.filter("spans", lambda s: s["kind"].isin(*private_data.PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors by inner product of every hundredth embedding."""
    embeddings = _table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences, written in training order and read back."""
    path = scratch_location(spark, "training-order")
    sequences = training_order_files.fixed_sequences(_table(spark, folder, "documents"))
    training_order_files.write_in_order(sequences, path, key=20_240_229)
    stored = training_order_files.read_from(spark, path)
    return stored.select("slot", "shard", (F.octet_length("tokens") / 2).cast("int").alias("n_tokens"), F.crc32("tokens").alias("tokens_crc32"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.main_texts(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as byte-level BPE ids and back: the number of ids, and digests of ids and decoded bytes."""
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = byte_merges.encode_texts(documents, decoded="decoded")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language's documents."""
    return phrases.collocations(_table(spark, folder, "documents"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the Merkle tree of all, and whether a copy with some texts in lower case still fits it."""
    documents = _table(spark, folder, "documents")
    digest = lambda text: merkle.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lower).otherwise(F.col("text"))
    proofs = merkle.prove_rows(documents, digest(F.col("text")), digest(found))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
