"""Full-table queries for the corpus operators, each taking a SparkSession and a data directory.

Where an operator returns texts, spans or token ids, its query returns counts and checksums instead,
which are small enough to store and to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from stayline.llm.boilerplate import extract_main_text
from stayline.llm.contamination import find_contamination
from stayline.llm.embeddings import find_near_duplicate_vectors
from stayline.llm.jaccard import jaccard_classes
from stayline.llm.language import fit_language_model, identify_languages
from stayline.llm.lines import drop_repeated_lines
from stayline.llm.packing import pack_sequences, with_checksums
from stayline.llm.repeats import remove_repeated_substrings
from stayline.llm.tables import (
    is_language_holdout,
    is_toxicity_holdout,
    read_table,
    train_toxicity_model,
)
from stayline.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids", "n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster within its label, and whether it is kept."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training without the `held_out` labels."""
    return score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing every repeated 400-byte substring."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        _count("repeated_spans", "n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for keeping each line only in the first document with it."""
    checksum = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    deduplicated = drop_repeated_lines(_read_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_dropped", checksum)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its site's boilerplate."""
    n_chars = length("text").cast("bigint").alias("n_chars")
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the positions of each document's tokens in packed sequences of up to 4,096 tokens."""
    packed = pack_sequences(_read_texts(spark, data_dir), vocabulary=vocabulary)
    return with_checksums(packed).drop("token_ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, training without the `held_out` documents."""
    is_holdout = is_language_holdout()
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~is_holdout)
    )
    return identify_languages(_read_texts(spark, data_dir), model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        "score",
        _count("segments", "n_segments"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    clusters = jaccard_classes(
        _read_texts(spark, data_dir), shingle_words=3, similarity_pct=90
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _count(array_col: Column | str, alias: str) -> Column:
    return size(array_col).cast("bigint").alias(alias)
