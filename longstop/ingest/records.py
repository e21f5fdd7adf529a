"""Split match files into tagged records.

A match file is a headerless CSV. Each line is a record whose first field, the tag, identifies its
type: ``info`` records hold match metadata and ``ball`` records hold one delivery each.
Spark's CSV reader exposes neither line numbers nor actual field counts, and both are needed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.functions.text import clean, split_fields, split_lines

INFO, BALL = "info", "ball"
# Shorter records lack their value (info) or extras (ball) and are skipped. Empty fields count toward the minimum.
MIN_FIELDS = {INFO: 3, BALL: 9}


def lines_in(content: Column) -> Column:
    """Decode a file's bytes into lines, including empty ones. Malformed UTF-8 becomes the replacement character."""
    return split_lines(F.make_valid_utf8(content.cast("string")))


def has_tag(line: Column, tag: str) -> Column:
    """Check whether a line's first field is ``tag``, ignoring case and surrounding whitespace.

    This matches on the raw line, so jobs only have to split the lines they need into fields.
    """
    return line.startswith(f"{tag},") | line.rlike(
        rf'^("?)(?U:\s*)(?i:{tag})(?U:\s*)\1(?:,|\z)'
    )


def is_accepted(fields: Column, tag: str) -> Column:
    """Check whether a record has the minimum number of fields for its tag."""
    return F.size(fields) >= MIN_FIELDS[tag]


def text_field(fields: Column, index: Column | int) -> Column:
    """Return the stripped field at the 0-based ``index``, or an empty string if the record is too short."""
    return clean(F.get(fields, index))


def with_fields(lines: DataFrame) -> DataFrame:
    """Replace the ``line`` column with a ``fields`` array."""
    # Without the generator, Spark would inline the expression into downstream filters and split each line twice.
    return lines.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line"))))
    ).drop("line")


def scan_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per non-empty ``line``. ``line_no`` is 1-based and counts empty lines."""
    lines = files.select(
        "*", F.posexplode(lines_in(F.col("content"))).alias("line_no", "line")
    ).drop("content")
    return lines.filter(F.col("line") != "").withColumn("line_no", F.col("line_no") + 1)


def scan_records(files: DataFrame) -> DataFrame:
    """Return every record of every file, with its ``line_no`` and unstripped ``fields``."""
    return with_fields(scan_lines(files))


def filter_records_by_tag(files: DataFrame, *tags: str) -> DataFrame:
    """Return the records that match one of ``tags``, adding the matched ``tag`` as a column."""
    matched_tag = F.coalesce(
        *(F.when(has_tag(F.col("line"), tag), tag) for tag in tags)
    )
    return with_fields(
        scan_lines(files)
        .withColumn("tag", matched_tag)
        .filter(F.col("tag").isNotNull())
    )


def scan_accepted_records(files: DataFrame, *tags: str) -> DataFrame:
    """Return the records that match one of ``tags`` and meet its minimum field count."""
    has_min_fields = F.coalesce(
        *(
            F.when(F.col("tag") == tag, is_accepted(F.col("fields"), tag))
            for tag in tags
        )
    )
    return filter_records_by_tag(files, *tags).filter(has_min_fields)


def parse_accepted_records(content: Column, tag: str) -> Column:
    """Parse a file's accepted ``tag`` records into an array of field arrays, in file order."""
    tagged_lines = F.filter(lines_in(content), lambda line: has_tag(line, tag))
    return F.filter(
        F.transform(tagged_lines, split_fields), lambda fields: is_accepted(fields, tag)
    )
