"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output back from Parquet, so losing an executor only
reruns that executor's tasks. Every stage but the last returns exactly the `documents` schema, with
`n_chars` recomputed where the text changed. Nulls pass through, and empty input gives empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from stayline.llm.contamination import find_contamination
from stayline.llm.jaccard import drop_near_duplicates
from stayline.llm.lines import drop_repeated_lines
from stayline.llm.packing import pack_sequences, with_checksums
from stayline.llm.tables import read_table, train_toxicity_model
from stayline.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from stayline.sources.scratch import materialize, workspace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`.

    Null and empty texts are kept. Rows are scored independently, including duplicates.
    """
    scored = score_toxicity(
        docs.select(DOCUMENT_COLUMNS), train_toxicity_model(spark, sf_dir)
    )
    is_empty = coalesce("text", lit("")) == ""
    return scored.filter(is_empty | (col("score") < TOXICITY_THRESHOLD)).select(
        DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines, keeping each only in the first document that contains it.

    Documents reduced to whitespace are dropped. Those that were already null or blank are kept.
    """
    deduplicated = drop_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    changed = col("n_dropped") > 0
    return _to_document_schema(
        deduplicated.filter(~changed | col("text").rlike(r"\S")), changed
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by 80% Jaccard similarity on five-word shingles.

    Duplicate rows collapse to one. Texts with no words never match and are all kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text, and strip that text from the rest.

    Texts with no words are kept. Rows are checked independently, including duplicates.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    matched = find_contamination(docs.select(DOCUMENT_COLUMNS), benchmark)
    cleaned = matched.filter(~col("contaminated")).withColumn("text", col("clean_text"))
    return _to_document_schema(cleaned, changed=col("n_hit") > 0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into sequences. Null or empty text yields only the end token."""
    return with_checksums(pack_sequences(docs))


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the sequence segments."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    with workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "sequences")


def _to_document_schema(df: DataFrame, changed: Column) -> DataFrame:
    n_chars = when(changed, length("text")).otherwise(col("n_chars"))
    return df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)
