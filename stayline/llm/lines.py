"""Line-level deduplication across documents, using only built-in DataFrame functions.

Lines are shuffled as 128-bit hashes. These are range-partitioned and sorted by document and
position, so each line's first occurrence is read before its duplicates. The result is one
compressed bitmap per document, and the full texts are moved only when the bitmaps are applied.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    first,
    flatten,
    floor,
    getbit,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from stayline.llm.frames import repartition_small_input, row_key, hash128, join_results
from stayline.llm.words import WHITE_SPACE
from stayline.operators.skew import max_salt_buckets
from stayline.sources.scratch import materialize, workspace

# Shorter lines, such as a closing brace or "Thanks.", recur without being boilerplate.
MIN_LINE_LENGTH = 10
# Sample one in this many lines to detect hot keys.
SAMPLE_INTERVAL = 16
MAX_HOT_LINES = 100_000

_HASH_COLUMNS = ["high", "low"]
_BITS_PER_WORD = 64


def drop_repeated_lines(
    documents: DataFrame, min_length: int = MIN_LINE_LENGTH
) -> DataFrame:
    """Drop lines of `text` that also occur under a smaller id; add `n_lines` and `n_dropped`.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. Lines shorter than `min_length` code points are always kept, as are all occurrences of a
    line in the document with the smallest id. A null or empty text counts as one empty line and is
    left unchanged.

    Rows that share an id count as one document, so duplicate rows do not remove each other's lines.
    Null ids are treated as a single id that sorts last.
    """
    with_bitmaps = join_results(documents, build_keep_bitmaps(documents, min_length))
    lines = split(coalesce("text", lit("")), "\n")
    kept_lines = _filter_lines_by_bitmap(lines, col("keep_bitmap"))
    is_unchanged = col("keep_bitmap").isNull()
    return with_bitmaps.withColumns(
        {
            "text": when(is_unchanged, col("text")).otherwise(
                array_join(kept_lines, "\n")
            ),
            "n_lines": size(lines).cast("bigint"),
            "n_dropped": coalesce("n_dropped", lit(0)),
        }
    )


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = MIN_LINE_LENGTH
) -> DataFrame:
    """Return `key`, `keep_bitmap` and `n_dropped` for each document with lines to drop.

    The bitmap maps word index n to a 64-bit mask for lines 64n to 64n + 63, where a set bit means
    the line is kept. Words with no dropped lines are omitted.
    """
    with workspace(documents.sparkSession) as store:
        duplicates = _find_duplicate_lines(store(_hash_lines(documents, min_length)))
        bit_mask = expr(f"shiftleft(1L, position % {_BITS_PER_WORD})")
        bitmap_words = duplicates.groupBy(
            "key", _bitmap_word_index(col("position")).alias("word")
        ).agg(bit_or(bit_mask).alias("dropped"))
        entries = sort_array(collect_list(struct("word", bitwise_not("dropped"))))
        bitmaps = bitmap_words.groupBy("key").agg(
            map_from_entries(entries).alias("keep_bitmap"),
            F.sum(bit_count("dropped")).alias("n_dropped"),
        )
        return materialize(bitmaps, "keep-bitmaps")


def _bitmap_word_index(position: Column) -> Column:
    return floor(position / _BITS_PER_WORD).cast("int")


def _filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    """Keep lines whose bit is set. Map lookups are linear, so each word is looked up only once."""

    def repeat_word_per_line(word_index: Column) -> Column:
        return array_repeat(
            coalesce(try_element_at(bitmap, word_index), lit(-1)), _BITS_PER_WORD
        )

    def is_kept(pair: Column, position: Column) -> Column:
        return pair["line"].isNotNull() & (
            getbit(pair["bits"], position % _BITS_PER_WORD) == 1
        )

    bits = flatten(
        transform(
            sequence(lit(0), _bitmap_word_index(size(lines) - 1)), repeat_word_per_line
        )
    )
    return F.filter(arrays_zip(lines.alias("line"), bits.alias("bits")), is_kept)[
        "line"
    ]


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE.decode()))
    )
    # `lower` is much faster but also changes letters outside A-Z, so use it only on ASCII lines.
    lowercased = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    return (
        repartition_small_input(documents.select("doc_id", "text"))
        .select(row_key().alias("key"), "text")
        .select("key", posexplode(trimmed).alias("position", "line"))
        .filter(length("line") >= min_length)
        .withColumn("line", lowercased)
        .select(*hash128("line"), "key.*", "position")
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the `key` and `position` of lines whose hash first occurs in another document.

    A hot line would skew a single range partition, so its owner is precomputed with an aggregation
    and its occurrences are salted across many partitions.
    """
    salt = pmod(xxhash64("doc_id", "position"), lit(max_salt_buckets(lines)))
    salted = lines.join(
        broadcast(_find_hot_lines(lines)), _HASH_COLUMNS, "left"
    ).withColumn("slice", when(col("hot"), salt).otherwise(0))
    partition_cols = [*_HASH_COLUMNS, "slice"]
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(asc_nulls_last("doc_id"), "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted.drop("hot")
        .repartitionByRange(*partition_cols)
        .withColumn("owner", coalesce("owner", first("doc_id").over(window)))
        .filter(~col("owner").eqNullSafe(col("doc_id")))
        .select(struct("doc_id", "text_hash").alias("key"), "position")
    )


def _find_hot_lines(lines: DataFrame) -> DataFrame:
    """Return the exact `owner` of up to `MAX_HOT_LINES` hashes, the most frequent in a sample."""
    hot_hashes = (
        lines.filter(
            pmod(xxhash64("doc_id", "position", "low"), lit(SAMPLE_INTERVAL)) == 0
        )
        .groupBy(*_HASH_COLUMNS)
        .count()
        .filter(col("count") > 1)
        .orderBy(desc("count"), *_HASH_COLUMNS)
        .limit(min(max_salt_buckets(lines), MAX_HOT_LINES))
    )
    return (
        lines.join(broadcast(hot_hashes), _HASH_COLUMNS, "left_semi")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("doc_id").alias("owner"), lit(True).alias("hot"))
    )
