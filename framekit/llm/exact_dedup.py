"""Exact deduplication behind a Bloom filter of repeated hashes.

Most texts of a large corpus occur once.  A first pass over the hashes marks
the filter slots that were hit at least twice; a second pass lets every row
with an unmarked slot through untouched, since its hash cannot be repeated.
Only the remaining rows are shuffled and compared by their full SHA-256.
A false positive costs one shuffled row and never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.sources.tables import read_table, stored

#: The filter has 4,096 blocks of 32,768 bits: 16 MB, whatever the input size.
BLOCK_INDEX_BITS = 12
BLOCK_BITS = 32_768


def _slots(digest: str) -> list[Column]:
    """Filter block of a digest and its two bit positions inside that block."""
    h = F.xxhash64(digest)
    return [
        F.shiftrightunsigned(h, 64 - BLOCK_INDEX_BITS).cast("int").alias("block"),
        h.bitwiseAND(F.lit(BLOCK_BITS - 1)).alias("first_bit"),
        F.shiftrightunsigned(h, 15).bitwiseAND(F.lit(BLOCK_BITS - 1)).alias("second_bit"),
    ]


def _is_set(bits: str, position: str) -> Column:
    byte = F.expr(f"cast(conv(hex(substring({bits}, cast({position} div 8 as int) + 1, 1)), 16, 10) as bigint)")
    return F.getbit(byte, F.expr(f"cast({position} % 8 as int)")) == 1


def repeated_slots(hashed: DataFrame) -> DataFrame:
    """Filter blocks with a bit set for every slot that at least two rows hit."""
    bits = F.explode(F.array_distinct(F.array("first_bit", "second_bit"))).alias("bit")
    return (
        hashed.select("block", bits)
        .groupBy("block", "bit").count()
        .where("count > 1")
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the row that stays among all rows with the same text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  Of equal texts the largest id stays.  A NULL text counts as
    empty; NULL ids come last, so ``keep_id`` is NULL only where every id of the
    group is.  Where rows repeat the id that stays, exactly one of them is kept.
    Other columns of ``df`` are not read.  An empty table gives an empty result.
    """
    digests = stored(
        df.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"),
        ),
        "exact-dedup",
    )
    hashed = digests.select("*", *_slots("text_sha256"))
    # At most 4,096 blocks of 4 KB each.
    checked = hashed.join(F.broadcast(repeated_slots(hashed)), "block", "left").select(
        "doc_id",
        "text_sha256",
        F.coalesce(_is_set("bits", "first_bit") & _is_set("bits", "second_bit"), F.lit(False)).alias("suspect"),
    )

    single = checked.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )

    # Rows repeating both id and text are counted, so a large group of copies
    # reaches the second aggregation as partial results only.
    copies = checked.where("suspect").groupBy("text_sha256", "doc_id").agg(F.count("*").alias("copies"))
    groups = copies.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    compared = copies.join(groups, "text_sha256").select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    )
    return single.unionByName(
        compared.select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents with the same text stays, for every document."""
    return exact_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))


DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same
           AND row_number() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
