"""Turn raw documents into clean, encoded training text, one stage after another.

Each stage works on everything the stage before it kept and returns the columns
of ``documents``; the last one adds the encoded text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm import decontamination, jaccard_join, language_id, pii, sentencepiece_codec
from formsight.session import work_dir

# Below this probability a text is in none of the known languages.
LEAST_LANGUAGE_SCORE = 0.4


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key from the text, above ordinary ids, where ``doc_id`` is NULL, and the name of a new column that keeps the id."""
    kept = _unused("id", docs)
    own = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    return docs.withColumns({kept: F.col("doc_id"), "doc_id": F.coalesce("doc_id", own)}), kept


def _unused(name: str, docs: DataFrame) -> str:
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _with_ids(keyed: DataFrame, kept: str, columns: list[str]) -> DataFrame:
    return keyed.withColumn("doc_id", F.col(kept)).select(columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no known language; without any ``lang`` labels, only the former."""
    model = language_id.train(docs, F.lit(True))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    aside = {c: _unused(f"_{c}", docs) for c in ("score", "lang_pred") if c in docs.columns}
    scored = language_id.identify_languages(docs.withColumnsRenamed(aside), model)
    kept = scored.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.drop("lang_pred", "score").withColumnsRenamed({new: old for old, new in aside.items()})


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if it was delivered repeatedly.

    Documents without an id are compared too, and give way to those with one.
    """
    keyed, kept = _keyed(docs)
    first = jaccard_join.near_duplicates(keyed).where("doc_id = component_id").select("doc_id").distinct()
    return _with_ids(keyed.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]), kept, docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed, kept = _keyed(docs)
    leaks = decontamination.contaminated(keyed, items).select("doc_id").distinct()
    return _with_ids(keyed.join(leaks, "doc_id", "left_anti"), kept, docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    keyed, kept = _keyed(docs)
    return _with_ids(pii.mask_personal_data(keyed), kept, docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return sentencepiece_codec.encode_pieces(docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data masking", without_personal_data),
    ("subword encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
