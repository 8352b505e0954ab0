"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
return unmodified input rows and preserve the input schema. An empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.jaccard import drop_near_duplicates
from riskframe.llm.jobs import SOURCE_WEIGHTS, read_corpus_table
from riskframe.llm.language import fit_language_model, filter_by_language_score
from riskframe.llm.mixing import cyclic_weights, mix_sources
from riskframe.llm.packing import pack_sequences
from riskframe.sources.store import Store


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose top language probability exceeds 0.5, using a model trained on rows with a ``lang`` label.

    Null texts and texts without letters are dropped. The result is empty if no document has a ``lang`` label.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each cluster. Documents without words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of the word count."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token ids into sequences."""
    return pack_sequences(docs)


STAGES = [
    ("language_id", filter_language),
    ("jaccard_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("packed_tokens", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet under ``output``, which the next stage reads."""
    store = Store(spark, output)
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = store.save(name, stage(spark, df, sf_dir))
    return df
