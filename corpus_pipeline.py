"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes it as Parquet in
the shared checkpoint folder and hands the reread rows to the next stage. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.llm import language_profiles, line_frequency, mixing, near_duplicates, packing
from runlake.llm.common import checkpoint_folder, documents
from runlake.llm.queries import tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sets ``lang`` to the language of the text; documents without one (no letters) go."""
    found = docs.withColumn("_found", language_profiles.identified(F.col("text"), language_profiles.learn(docs)))
    kept = found.where(F.col("_found.lang_pred") != language_profiles.NO_LANGUAGE)
    return kept.withColumn("lang", F.col("_found.lang_pred")).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts the lines that stand on many pages of a source; ``n_chars`` follows the text."""
    cleaned = line_frequency.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    return near_duplicates.without_duplicates(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Samples the documents to the target mixture of sources, languages and topics."""
    rows = docs.withColumns({"_topic": mixing.topic(F.col("text")), "_tokens": mixing.n_tokens(F.col("text"))})
    mixture = mixing.fit_mixture(rows, ["source", "lang", "_topic"], "_tokens")
    return mixture.apply(rows).where("sampled").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack(packing.pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language", identify_language),
    ("boilerplate", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; returns the last one's rows."""
    docs = documents(spark, folder)
    target = checkpoint_folder(spark)
    for name, stage in STAGES:
        path = f"{target}/{name}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
