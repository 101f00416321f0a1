"""From raw documents to token ids: the stages a training corpus goes through.

Each stage takes ``(spark, docs, source_dir)`` and returns what it keeps of
``docs``, with the columns of ``documents``; the last returns token ids. Between
stages the documents are written, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.bpe import WORD_TOKENIZER, encode_texts, read_definition
from kirana.llm.common import read_table, staged
from kirana.llm.decontaminate import drop_contaminated
from kirana.llm.line_dedup import drop_repeated_lines
from kirana.llm.simhash import keep_one_of_each
from kirana.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the grammar of abusive clauses doesn't reject."""
    return drop_toxic(docs, read_table(spark, source_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, less the later copies of runs of lines; ``n_chars`` follows the text."""
    cut = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_texts(docs, read_definition(WORD_TOKENIZER))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
