"""Text cleaning and extraction jobs over free-text order notes (``order_notes``).

Every job is a projection with JVM-side regular expressions over whole texts;
none calls Python.  Patterns are Java regular expressions with ASCII classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.functions import convert as C
from framekit.functions import text as T
from framekit.plans.common import notes
from framekit.sources.tables import new_work_dir


def note_collapse_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Every run of whitespace in note text collapsed to one space; nothing trimmed."""
    return notes(spark, root, "note_text").select("note_id", T.collapse_whitespace("note_text").alias("clean_text"))


NOTE_COLLAPSE_WHITESPACE_SQL = r"""
SELECT note_id, regexp_replace(note_text, '[ \t\n\r\x0B\f]+', ' ', 'g') AS clean_text FROM order_notes"""


def note_first_email(spark: SparkSession, root: str) -> DataFrame:
    """The first e-mail address written in each note."""
    return notes(spark, root, "note_text").select("note_id", T.first_match("note_text", T.EMAIL_PATTERN).alias("first_email"))


NOTE_FIRST_EMAIL_SQL = r"""
SELECT note_id, nullif(regexp_extract(note_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), '') AS first_email FROM order_notes"""


def note_first_phone_digits(spark: SparkSession, root: str) -> DataFrame:
    """The first phone number of each note (extension included), reduced to its digits."""
    phone = T.first_match("note_text", T.PHONE_PATTERN)
    return notes(spark, root, "note_text").select("note_id", T.digits_only(phone).alias("phone_digits"))


NOTE_FIRST_PHONE_DIGITS_SQL = r"""
SELECT note_id, regexp_replace(nullif(regexp_extract(note_text, '\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?: ext\. [0-9]+)?'), ''), '[^0-9]', '', 'g') AS phone_digits
FROM order_notes"""


def note_first_number(spark: SparkSession, root: str) -> DataFrame:
    """The first run of ASCII digits in each note and the number of such runs."""
    return notes(spark, root, "note_text").select(
        "note_id",
        T.first_match("note_text", T.NUMBER_PATTERN).alias("first_number"),
        T.match_count("note_text", T.NUMBER_PATTERN).alias("number_count"),
    )


NOTE_FIRST_NUMBER_SQL = r"""
SELECT note_id, nullif(regexp_extract(note_text, '[0-9]+'), '') AS first_number,
       CAST(len(regexp_extract_all(note_text, '[0-9]+')) AS INTEGER) AS number_count FROM order_notes"""


def note_first_digit_position(spark: SparkSession, root: str) -> DataFrame:
    """1-based code-point position of the first ASCII digit, 0 when there is none."""
    return notes(spark, root, "note_text").select(
        "note_id", T.first_position("note_text", "0-9").alias("digit_position")
    )


NOTE_FIRST_DIGIT_POSITION_SQL = r"""
SELECT note_id, CASE WHEN note_text IS NULL THEN NULL WHEN regexp_matches(note_text, '[0-9]')
       THEN CAST(length(regexp_extract(note_text, '^[^0-9]*')) + 1 AS INTEGER) ELSE 0 END AS digit_position FROM order_notes"""


def note_contact_mask(spark: SparkSession, root: str) -> DataFrame:
    """Every e-mail address, then every phone number, replaced by a placeholder, with counts."""
    n = notes(spark, root, "note_text")
    emails_masked = T.replace_pattern("note_text", T.EMAIL_PATTERN, "[email]")
    n = n.select(
        "note_id",
        T.match_count("note_text", T.EMAIL_PATTERN).alias("emails"),
        emails_masked.alias("_step"),
    )
    return n.select(
        "note_id",
        T.replace_pattern("_step", T.PHONE_PATTERN, "[phone]").alias("masked_text"),
        "emails",
        T.match_count("_step", T.PHONE_PATTERN).alias("phones"),
    )


NOTE_CONTACT_MASK_SQL = r"""
WITH a AS (SELECT note_id,
  CAST(len(regexp_extract_all(note_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS INTEGER) AS emails,
  regexp_replace(note_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[email]', 'g') AS t FROM order_notes)
SELECT note_id, regexp_replace(t, '\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?: ext\. [0-9]+)?', '[phone]', 'g') AS masked_text, emails,
  CAST(len(regexp_extract_all(t, '\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?: ext\. [0-9]+)?')) AS INTEGER) AS phones FROM a"""


def note_trim_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Trim spaces, and spaces plus tabs, from note ends; UTF-16 sizes before and after."""
    n = notes(spark, root, "note_text").select(
        "note_id",
        "note_text",
        T.trim_chars("note_text", " ").alias("trim_spaces"),
        T.trim_chars("note_text", " \t").alias("trim_blanks"),
    )
    return n.select(
        "note_id",
        "trim_spaces",
        "trim_blanks",
        T.utf16_bytes("note_text").alias("bytes_before"),
        T.utf16_bytes("trim_spaces").alias("bytes_spaces"),
        T.utf16_bytes("trim_blanks").alias("bytes_blanks"),
        T.length_ignoring_trailing_spaces("note_text").alias("char_length"),
    )


def note_tag_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per comma-separated tag; empty tags kept, NULL tags give no rows."""
    return notes(spark, root, "tags").select("note_id", F.explode(F.split("tags", ",", -1)).alias("tag"))


NOTE_TAG_SPLIT_SQL = "SELECT note_id, unnest(string_split(tags, ',')) AS tag FROM order_notes WHERE tags IS NOT NULL"


def note_tag_split_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """One row per comma-separated tag with its 1-based position."""
    n = notes(spark, root, "tags").select("note_id", F.posexplode(F.split("tags", ",", -1)).alias("_pos", "tag"))
    return n.select("note_id", (F.col("_pos") + 1).cast("long").alias("ordinal"), "tag")


NOTE_TAG_SPLIT_ORDINAL_SQL = """
SELECT note_id, CAST(generate_subscripts(string_split(tags, ','), 1) AS BIGINT) AS ordinal, unnest(string_split(tags, ',')) AS tag
FROM order_notes WHERE tags IS NOT NULL"""


def error_detail_text(spark: SparkSession, root: str) -> DataFrame:
    """Error message text after its fixed seven-character prefix."""
    return notes(spark, root, "error_message").select("note_id", T.substring_from("error_message", 8).alias("error_detail"))


ERROR_DETAIL_TEXT_SQL = "SELECT note_id, substr(error_message, 8) AS error_detail FROM order_notes"


def amount_text_parse(spark: SparkSession, root: str) -> DataFrame:
    """Hand-typed amounts as ``decimal(12,2)``; text that is not a plain number becomes NULL."""
    n = notes(spark, root, "amount_text").withColumn("amount", C.decimal_or_null("amount_text", 12, 2))
    return n.select(
        "note_id", "amount_text", "amount", (~(F.col("amount_text").isNotNull() & F.col("amount").isNull())).alias("is_valid")
    )


def amount_text_strict_cast(spark: SparkSession, root: str) -> DataFrame:
    """Amounts as ``decimal(12,2)``; the job fails naming the first value that is not a number."""
    n = notes(spark, root, "amount_text")
    return n.select("note_id", C.decimal_strict("amount_text", 12, 2, what="amount text").alias("amount"))


def culture_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Dates typed month-first (en-us) or day-first (fr-fr); invalid text becomes NULL."""
    n = notes(spark, root, "date_text", "culture")
    return n.select("note_id", "date_text", "culture", C.date_by_culture("date_text", "culture").alias("parsed_date"))


def note_payload_decode(spark: SparkSession, root: str) -> DataFrame:
    """Base64 payloads decoded to bytes and UTF-8 text; damaged input becomes NULL."""
    n = notes(spark, root, "payload_b64").withColumn("payload_bytes", C.base64_decode("payload_b64"))
    return n.select("note_id", "payload_bytes", C.utf8_text("payload_bytes").alias("payload_text"))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def amount_text_strict_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the strictly converted amounts; nothing is written when any value is invalid."""
    path = out_dir or new_work_dir(spark, "amounts")
    return write_parquet(amount_text_strict_cast(spark, root), path)


def note_tags_clean(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned tags per note: tokens trimmed of spaces and lower-cased, empty ones dropped."""
    t = notes(spark, root, "tags").select("note_id", F.explode(F.split("tags", ",", -1)).alias("tag"))
    t = t.select("note_id", F.lower(F.trim("tag")).alias("tag")).filter(F.col("tag") != "")
    return t.distinct()


NOTE_TAGS_CLEAN_SQL = """
SELECT DISTINCT note_id, lower(trim(tag, ' ')) AS tag
FROM (SELECT note_id, unnest(string_split(tags, ',')) AS tag FROM order_notes WHERE tags IS NOT NULL)
WHERE trim(tag, ' ') <> ''"""


# Reference codes such as ABC-12345-XY: capitals, digits, capitals joined by hyphens.
REFERENCE_CODE_PATTERN = "[A-Z]+-[0-9]+-[A-Z]+"


def note_reference_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every reference code written in note text, one row per occurrence with its 1-based ordinal."""
    n = notes(spark, root, "note_text").select(
        "note_id", F.posexplode(F.regexp_extract_all("note_text", F.lit(REFERENCE_CODE_PATTERN), 0)).alias("_pos", "code")
    )
    return n.select("note_id", (F.col("_pos") + 1).cast("long").alias("ordinal"), "code")


NOTE_REFERENCE_CODES_SQL = """
SELECT note_id, CAST(generate_subscripts(regexp_extract_all(note_text, '[A-Z]+-[0-9]+-[A-Z]+'), 1) AS BIGINT) AS ordinal,
       unnest(regexp_extract_all(note_text, '[A-Z]+-[0-9]+-[A-Z]+')) AS code
FROM order_notes WHERE note_text IS NOT NULL"""
