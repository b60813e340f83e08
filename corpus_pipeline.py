"""From raw documents to packed training sequences, in five stages.

Quality rules, language identification and the near-duplicate join drop
documents, private data is masked in the texts, and what is left is packed.
Each stage reads what the one before it stored, so a run can be looked at, or
taken up again, between any two stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import language, near_duplicates, packing, private_data, quality
from salesmart.session import scratch_location

#: A document stays if its language is at least this probable.
LEAST_SCORE = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return quality.keep_good(docs)


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear, with that language in ``lang``.

    Unless its label says the same, a document must also read like the labelled ones of that language.
    """
    model = language.learn_languages(docs)
    # Other columns may have any names; each text is handed over once.
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select(rest.alias("row"), "text", "lang")
    found = language.identify_languages(rows, model)
    usual = F.col("lang").eqNullSafe(F.col("lang_pred"))
    for name, least in language.least_char_scores(docs, model).items():
        usual = usual | (F.col("lang_pred") == name) & (F.col("char_score") >= least)
    clear = found.where(usual & (F.col("score") >= LEAST_SCORE))
    columns = {"text": F.col("text"), "lang": F.col("lang_pred")}
    return clear.select(*[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8 or more."""
    return near_duplicates.keep_one_of_each(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with private data replaced by its kind."""
    return private_data.mask_private_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("language", documents_in_known_languages),
    ("near duplicates", distinct_documents),
    ("private data", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each stored in the shared folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    place = scratch_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
