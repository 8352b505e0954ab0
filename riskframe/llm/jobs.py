"""Jobs that run each corpus operator on a full table, given a Spark session and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.chunks import remove_repeated_chunks
from riskframe.llm.decontamination import find_contamination
from riskframe.llm.embeddings import cluster_embeddings
from riskframe.llm.frames import join_summary
from riskframe.llm.jaccard import cluster_by_jaccard
from riskframe.llm.language import fit_language_model, identify_language
from riskframe.llm.mixing import allocate_copies, cyclic_weights
from riskframe.llm.packing import SEQUENCE_LENGTH, pack_sequences
from riskframe.llm.sharding import assign_shards, write_shards
from riskframe.llm.suffixes import remove_repeated_windows
from riskframe.llm.urls import UrlRule, host_reputation, classify_urls, url_path
from riskframe.sources.store import Store

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from model training."""
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 3 = 1, false)").alias(
        "held_out"
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out))
    return identify_language(
        docs.select("doc_id", held_out, "text"), model, keep_text=False
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and hash the matching item ids."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark"), keep_text=False
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) as n_items",
        "sha2(array_join(items, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``url`` of each labelled page with a ``bad`` flag for low-quality or toxic content.

    Labels are keyed by document id, which is extracted from the end of the URL path, as in ``/en/17.html``.
    """
    doc_id = (
        F.regexp_extract(url_path("url"), r"/(\d+)(\.\w+|/)?\z", 1)
        .try_cast("bigint")
        .alias("doc_id")
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("any(greatest(quality = 0, toxic = 1)) as bad")
    )
    return join_summary(pages.select("url", doc_id), doc_labels, "doc_id").select(
        "url", "bad"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to host reputation."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    page_labels = label_pages(pages, read_corpus_table(spark, data_dir, "labels"))
    return classify_urls(pages, host_reputation(pages, page_labels), URL_RULES).drop(
        "url"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9, marking each cluster's smallest id as kept."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    allocated = allocate_copies(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return allocated.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "copies",
        "source",
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    ranks_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise all documents and pack the token ids into fixed-length training sequences."""
    return pack_sequences(
        read_corpus_table(spark, data_dir, "documents"), ranks_path, length
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document, using content-defined chunking."""
    deduped = remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.selectExpr(
        "doc_id", "n_bytes", "n_removed", "bigint(size(spans)) as n_spans", "text"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that are repeated in the corpus, and hash each document's remaining text."""
    deduped = remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 32, output: str | None = None
) -> DataFrame:
    """Write the documents to balanced shards and return each document's shard assignment."""
    assigned = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), range(shards)
    )
    with Store(spark, output).writing("shards", {"shards": shards}) as output_dir:
        written = write_shards(assigned, output_dir)
    return written.select("doc_id", "slot", "shard")
