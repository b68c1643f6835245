"""Code lists: parse SAS ``proc format`` text into lookup tables.

The text is parsed by regular expressions on the executors, one task per
file; blocks are found by name, never by line number.  Block and entry
patterns use possessive quantifiers so a long block cannot exhaust the regex
engine's stack.

A block starts at a line beginning (after white space) with ``value NAME``
and ends at the first ``;`` outside single quotes.  Entries are
``code = 'label'``; the code may be quoted, the label may hold ``=``, ``;``
or commas, and a doubled apostrophe stands for one.  The visa categories are
not a block: they are ``n = Label`` lines inside the comment that starts with
``I94VISA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.text import first_token, strip_space, unquote_sas

# A whole block: the name, then quoted pieces or other text up to the first
# unquoted semicolon.
BLOCK_PATTERN = r"(?m)^[ \t]*value[ \t]+(\S++)((?:'[^']*+'|[^';]++)*+);"
# One entry of a block: a quoted or bare code, '=', and a quoted label.
ENTRY_PATTERN = r"(?:'((?:[^']++|'')*+)'|([^\s'=;]++))\s*+=\s*+'((?:[^']++|'')*+)'"
# The comment that lists visa categories, and its "n = Label" lines.
VISA_COMMENT_PATTERN = r"/\*\s*+(I94VISA)((?:[^*]++|\*(?!/))*+)\*/"
VISA_LINE_PATTERN = r"(?m)^[ \t]*+([0-9]++)[ \t]*+=[ \t]*+([^\r\n]*)$"

# Block names of the lookups, as written in the code-list text.
COUNTRY_BLOCK = "i94cntyl"
PORT_BLOCK = "$i94prtl"
MODE_BLOCK = "i94model"
STATE_BLOCK = "i94addrl"
VISA_BLOCK = "I94VISA"


def _clean(c):
    return strip_space(unquote_sas(c))


def extract_labels(label_files: DataFrame) -> DataFrame:
    """Every entry of every code-list file: ``file, format, code, label``.

    Codes stay text ('060' stays '060').  Codes and labels lose their quotes
    and surrounding white space; a doubled apostrophe becomes one.
    """
    files = label_files.select(F.col("path").alias("file"), "content")
    blocks = files.select(
        "file",
        F.explode(F.regexp_extract_all("content", F.lit(BLOCK_PATTERN), 0)).alias("block"),
    ).select(
        "file",
        F.regexp_extract("block", BLOCK_PATTERN, 1).alias("format"),
        F.regexp_extract("block", BLOCK_PATTERN, 2).alias("body"),
    )
    entries = blocks.select(
        "file",
        "format",
        F.inline(
            F.arrays_zip(
                F.regexp_extract_all("body", F.lit(ENTRY_PATTERN), 1).alias("quoted"),
                F.regexp_extract_all("body", F.lit(ENTRY_PATTERN), 2).alias("bare"),
                F.regexp_extract_all("body", F.lit(ENTRY_PATTERN), 3).alias("text"),
            )
        ),
    ).select(
        "file",
        "format",
        _clean(F.when(F.col("bare") == "", F.col("quoted")).otherwise(F.col("bare"))).alias("code"),
        _clean(F.col("text")).alias("label"),
    )
    visa = files.select(
        "file", F.explode(F.regexp_extract_all("content", F.lit(VISA_COMMENT_PATTERN), 2)).alias("body")
    ).select(
        "file",
        F.lit(VISA_BLOCK).alias("format"),
        F.inline(
            F.arrays_zip(
                F.regexp_extract_all("body", F.lit(VISA_LINE_PATTERN), 1).alias("code"),
                F.regexp_extract_all("body", F.lit(VISA_LINE_PATTERN), 2).alias("label"),
            )
        ),
    ).select("file", "format", strip_space("code").alias("code"), strip_space("label").alias("label"))
    return entries.unionByName(visa)


def newest_edition(label_files: DataFrame) -> DataFrame:
    """The code-list file with the greatest ``modified_at``."""
    latest = label_files.agg(F.max("modified_at").alias("modified_at"))
    return label_files.join(latest, "modified_at", "left_semi")


def block_entries(labels: DataFrame, block: str) -> DataFrame:
    return labels.where(F.col("format") == F.lit(block))


def countries(labels: DataFrame) -> DataFrame:
    """Country codes as int with their labels, placeholders included."""
    return block_entries(labels, COUNTRY_BLOCK).select(
        F.col("code").try_cast("int").alias("code"), F.col("label").alias("country")
    )


def states(labels: DataFrame) -> DataFrame:
    """Destination state codes (text) with names, the catch-all 99 included."""
    return block_entries(labels, STATE_BLOCK).select(
        F.col("code").alias("state_code"), F.col("label").alias("state")
    )


def ports(labels: DataFrame) -> DataFrame:
    """Port codes with the city: the label up to its first comma, trimmed."""
    return block_entries(labels, PORT_BLOCK).select(
        F.col("code").alias("port_code"), first_token("label", ",").alias("port_city")
    )


def visas(labels: DataFrame) -> DataFrame:
    return block_entries(labels, VISA_BLOCK).select(
        F.col("code").try_cast("int").alias("visa_code"), F.col("label").alias("visa")
    )


def modes(labels: DataFrame) -> DataFrame:
    return block_entries(labels, MODE_BLOCK).select(
        F.col("code").try_cast("int").alias("mode_code"), F.col("label").alias("mode")
    )


LOOKUP_BUILDERS = {
    "countries": countries,
    "states": states,
    "ports": ports,
    "visas": visas,
    "modes": modes,
}

HISTORY_SCHEMA = "format string, code string, label string, valid_from timestamp, valid_to timestamp"


def edition_entries(label_files: DataFrame) -> DataFrame:
    """Entries of every edition with the edition's time: ``format, code, label, modified_at``."""
    stamped = label_files.select(F.col("path").alias("file"), "modified_at")
    return extract_labels(label_files).join(stamped, "file").select("format", "code", "label", "modified_at")


def label_history(label_files: DataFrame) -> DataFrame:
    """Versioned history of labels over all editions, built in one pass.

    A version is a maximal run of consecutive editions in which a code keeps
    the same label.  ``valid_to`` is the time of the next edition that changes
    or drops the code, NULL while it lasts to the newest edition.
    """
    editions = (
        label_files.select("modified_at").distinct()
        .withColumn("edition", F.dense_rank().over(Window.orderBy("modified_at")))
    )
    entries = edition_entries(label_files).join(F.broadcast(editions), "modified_at")
    by_code = Window.partitionBy("format", "code").orderBy("edition")
    prev_edition = F.lag("edition").over(by_code)
    prev_label = F.lag("label").over(by_code)
    starts = entries.withColumn(
        "starts",
        (prev_edition.isNull() | (prev_edition != F.col("edition") - 1) | ~prev_label.eqNullSafe(F.col("label")))
        .cast("int"),
    ).withColumn("version", F.sum("starts").over(by_code.rowsBetween(Window.unboundedPreceding, 0)))
    versions = starts.groupBy("format", "code", "version").agg(
        F.min_by("label", "edition").alias("label"),
        F.min("modified_at").alias("valid_from"),
        (F.max("edition") + 1).alias("next_edition"),
    )
    closing = editions.select(F.col("edition").alias("next_edition"), F.col("modified_at").alias("valid_to"))
    return versions.join(F.broadcast(closing), "next_edition", "left").select(
        "format", "code", "label", "valid_from", "valid_to"
    )


def merge_edition(history: DataFrame, entries: DataFrame, edition_time) -> DataFrame:
    """Merge one new edition's entries (``format, code, label``) into a stored history.

    Open versions whose code is dropped or relabelled close at
    ``edition_time``; new codes and new labels open versions.  An edition with
    no changes leaves the history unchanged.
    """
    t = F.lit(edition_time).cast("timestamp")
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull()).withColumn("_in_open", F.lit(True))
    new = entries.select("format", "code", F.col("label").alias("new_label"), F.lit(True).alias("_in_new"))
    j = open_.join(new, ["format", "code"], "full_outer")
    same = F.col("label").eqNullSafe(F.col("new_label"))
    in_open = F.col("_in_open").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    kept = j.where(in_open & in_new & same).select("format", "code", "label", "valid_from", "valid_to")
    ended = j.where(in_open & ~(in_new & same)).select(
        "format", "code", "label", "valid_from", t.alias("valid_to")
    )
    opened = j.where(in_new & ~(in_open & same)).select(
        "format", "code", F.col("new_label").alias("label"), t.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    return closed.unionByName(kept).unionByName(ended).unionByName(opened)
