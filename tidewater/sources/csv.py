"""Landed CSV files.

Trip files are read as text, one row per physical line, so every record keeps its file
name and line number (for quarantine, lineage into the lake, and exactly-once streaming).
Fields are split with Spark's regex functions, not Python: a field is either a quoted
``"..."`` (commas and doubled quotes inside) or unquoted text up to the next comma.

The text is scanned once: its lines are stored with the file, split and position they came
from, and the parsed records likewise. Line numbers, the header check and the ordinal of the
loaded rows are all derived from those stored values, so they do not depend on how many cores
a later pass has. No shuffle touches the lines.

Records of trip files may span lines where a quoted field holds a line break; see
``records_across_lines``. The small zone lookup is read with Spark's own CSV reader in
``multiLine`` mode, which reads each such file in one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import fits_broadcast, lookup_join
from tidewater.operators.ordinal import ordinal_of_stored, split_shifts
from tidewater.sources.quotes import FILE, PIECE, PLACE, count_char, locate_records, odd_quotes
from tidewater.workspace import Scratch

# One CSV field after its leading comma: a complete quoted field followed by a comma or the
# end, else unquoted text up to the next comma. Lines get a comma prepended, so every field
# match consumes at least that comma and an empty first field is not skipped.
# Possessive runs keep a long quoted field from exhausting the matcher's stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
# One field of a record whose quotes are balanced: text up to the next comma outside quotes.
RECORD_FIELD_PATTERN = r',([^,"]*+(?:"[^"]*+"[^,"]*+)*+)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'

# The text split a line came from, and the stored piece of it that a record was parsed in.
TEXT_SPLIT = ["__path", "__block"]
RECORD_SPLIT = [*TEXT_SPLIT, "__stored_path", "__stored_block"]
# Text lines end at line feeds; a carriage return before one belongs to the line break.
LINE_OPTIONS = {"lineSep": "\n"}
# Most characters of records spanning lines that are sent to every task.
MAX_BROADCAST_CHARS = 64_000_000

Convert = Callable[[DataFrame], DataFrame]


class HeaderMismatch(ValueError):
    """Files that should share one header do not."""


def _path_part(uri: str) -> str:
    """The path of a URI or plain path: ``file:/a/b``, ``hdfs://nn:8020/a/b`` -> ``/a/b``."""
    match = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(/.*)$", uri)
    return match.group(2) if match else uri


def _relative_name(path: Column, root: str) -> Column:
    """The file's path below ``root``, e.g. ``landing/yellow_tripdata_2021-01_p000.csv``."""
    tail = _path_part(root).rstrip("/") + "/"
    # Scans report paths percent-encoded, but for plus signs.
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    # The root comes first in the path; folders below it may have the same name.
    start = F.locate(tail, path)
    return F.when(start > 0, F.substring(path, start + len(tail), F.length(path))).otherwise(path)


def tag_text(raw: DataFrame) -> DataFrame:
    """``line``, ``__path``, ``__block`` of a text scan, taken straight from the scan.

    In a stream, apply this to the streaming source; the numbering then runs per batch.
    """
    value = F.col("value")
    return raw.select(
        F.when(value.endswith("\r"), F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value).alias("line"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
    )


def store_lines(tagged: DataFrame, scratch: Scratch, pattern: str = FIELD_PATTERN) -> DataFrame:
    """Store tagged lines, still in scan order, with their position, field count and quote parity."""
    counts = {
        "__n_fields": count_fields(F.col("line"), pattern),
        "__odd": odd_quotes(F.col("line")),
        "__pos": F.monotonically_increasing_id(),
    }
    return scratch.store(tagged.withColumns(counts), "csv-lines")


def number_lines(stored: DataFrame, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Add ``file_name`` (path below ``root``) and the 1-based ``line_no`` to stored lines.

    ``rows`` are those to number (default: all), each with its line's stored columns.
    """
    shifts = split_shifts(stored, TEXT_SPLIT, "__pos", group_cols=["__path"])
    rows = stored if rows is None else rows
    return ordinal_of_stored(rows, shifts, TEXT_SPLIT, "__pos", "line_no", start=1).withColumn(
        "file_name", _relative_name(F.col("__path"), root)
    )


def scan_text(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Tagged lines of the files under ``root`` whose names match ``pattern``."""
    reader = spark.read.options(**LINE_OPTIONS, recursiveFileLookup="true", pathGlobFilter=pattern)
    return tag_text(reader.text(root))


def read_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Physical lines of the files under ``root``: ``file_name``, ``line_no``, ``line``."""
    stored = store_lines(scan_text(spark, root, pattern), Scratch(spark))
    return number_lines(stored, root).select("file_name", "line_no", "line")


def split_fields(line: Column, pattern: str = FIELD_PATTERN) -> Column:
    """The raw (still quoted) fields of a line; an empty line has none."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(pattern), 1)
    # Most lines hold no quotes: every comma parts two fields there, which needs no pattern.
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(line.contains('"'), fields)
        .otherwise(F.split(line, ",", -1))
    )


def count_fields(line: Column, pattern: str = FIELD_PATTERN) -> Column:
    """How many fields :func:`split_fields` finds."""
    return F.when((line == "") | line.contains('"'), F.size(split_fields(line, pattern))).otherwise(
        count_char(line, ",") + 1
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and undouble inner quotes; empty text becomes NULL."""
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    # Most fields are unquoted: a first-character test skips the pattern for them.
    quoted = field.startswith('"') & field.rlike(_QUOTED)
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def header_names(stored: DataFrame) -> list[str]:
    """The one header shared by all files (their first lines); fails when they differ."""
    heads = (
        stored.where(F.col("__block") == 0)
        .groupBy("__path")
        .agg(F.min_by("line", "__pos").alias("line"))
        .select(F.transform(split_fields(F.col("line")), unquote).alias("names"))
        .distinct()
        .limit(2)
        .collect()
    )
    if not heads:
        raise HeaderMismatch("no header line found")
    if len(heads) > 1:
        raise HeaderMismatch(f"files have different headers: {heads[0].names} vs {heads[1].names}")
    names = [n if n is not None else "" for n in heads[0].names]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise HeaderMismatch(f"header names repeat (case-insensitively): {names}")
    return names


def _checked_header(stored: DataFrame, names: Sequence[str] | None) -> list[str]:
    found = header_names(stored)
    if names is not None and list(names) != found:
        raise HeaderMismatch(f"header {found} differs from the fixed columns {list(names)}")
    return found


def _in_stored_order(stored: DataFrame) -> DataFrame:
    """Stored lines with the piece of the store they lie in, to read them in order again."""
    return stored.select(
        "*",
        F.col("_metadata.file_path").alias("__stored_path"),
        F.col("_metadata.file_block_start").alias("__stored_block"),
    )


def _store_records(
    rows: DataFrame, names: Sequence[str], scratch: Scratch, pattern: str, convert: Convert | None
) -> DataFrame:
    """Parse the non-blank records that fit the header; store them in the order they come in."""
    values = [F.get(F.col("__fields"), i).alias(n) for i, n in enumerate(names)]
    parsed = rows.where((F.col("line") != "") & (F.col("__n_fields") <= len(names))).select(
        "line",
        *RECORD_SPLIT,
        "__pos",
        F.monotonically_increasing_id().alias("__record"),
        # One expression for all fields: one for each makes code too large for Java to compile.
        F.transform(split_fields(F.col("line"), pattern), unquote).alias("__fields"),
    )
    records = parsed.select("*", *values).drop("__fields")
    return scratch.store(convert(records) if convert else records, "csv-records")


def _quarantined(numbered: DataFrame, reason: str) -> DataFrame:
    nothing = F.lit(None).cast("string")
    return numbered.select(
        "file_name",
        "line_no",
        "line",
        F.lit(reason).alias("reason"),
        nothing.alias("column_name"),
        nothing.alias("value"),
    )


def records_of_lines(
    stored: DataFrame,
    root: str,
    scratch: Scratch,
    names: Sequence[str] | None = None,
    convert: Convert | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """``(kept, quarantined, names)`` from stored lines; see :func:`read_csv_records`."""
    found = _checked_header(stored, names)
    parsed = _store_records(_in_stored_order(stored), found, scratch, FIELD_PATTERN, convert)
    # A file's header is the first record of its first split: without it, the positions of
    # the other records still follow each other.
    kept = number_lines(stored, root, parsed).where("line_no > 1")
    overlong = number_lines(stored, root, stored.where(F.col("__n_fields") > len(found)))
    return kept, _quarantined(overlong, "too_long"), found


def records_across_lines(
    stored: DataFrame,
    root: str,
    scratch: Scratch,
    names: Sequence[str] | None = None,
    convert: Convert | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """As :func:`records_of_lines`, for files whose quoted fields may hold line breaks.

    ``stored`` comes from :func:`store_lines` with ``RECORD_FIELD_PATTERN``. ``line`` is a record's
    whole text with line feeds, ``line_no`` its first line. A record whose quote is still open at
    the end of its file is quarantined as ``unclosed_quote``. The header stands on one line.

    Only lines of records that span several are brought together; all others stay where they are.
    """
    found = _checked_header(stored, names)
    counts = stored.select(
        F.col("__path").alias(FILE), F.col("__block").alias(PIECE), F.col("__pos").alias(PLACE), "__odd"
    )
    located = locate_records(counts, scratch).where(f"__record <> {PLACE} or __odd = 1")
    parts = scratch.store(located.select(F.col(PLACE).alias("__part"), "__record"), "record-parts")
    joined = (
        lookup_join(stored, parts, ["__pos"], ["__part"])
        .groupBy("__path", F.col("__record").alias("__pos"))
        .agg(
            F.sort_array(F.collect_list(F.struct("__block", "__pos", "line"))).alias("lines"),
            (F.sum("__odd") % 2 == 1).alias("unclosed"),
        )
        .select("__path", "lines.__block", "__pos", "unclosed", F.array_join("lines.line", "\n").alias("line"))
        .withColumn("__block", F.get("__block", F.lit(0)))
    )
    joined = scratch.store(joined, "joined-records")
    whole = joined.where("not unclosed").select(
        F.col("__pos").alias("__first"),
        F.col("line").alias("__text"),
        F.size(split_fields(F.col("line"), RECORD_FIELD_PATTERN)).alias("__text_fields"),
    )
    # Each of these lines gives way: the first one to its record's text, the others to nothing.
    changes = scratch.store(parts.join(whole, F.col("__part") == F.col("__first"), "left"), "changed-lines")
    size = changes.agg(F.sum(F.length("__text"))).first()[0] or 0
    lines, own = _in_stored_order(stored), F.col("__pos") == F.col("__part")
    if size <= MAX_BROADCAST_CHARS and fits_broadcast(changes):
        lines = lines.join(F.broadcast(changes), own, "left")
    else:
        # A shuffled join loses the order of the lines; sorted partitions bring it back.
        lines = lines.join(changes, own, "left").orderBy(*TEXT_SPLIT, "__pos")
        lines = lines.withColumns(
            {"__stored_path": F.lit(""), "__stored_block": F.spark_partition_id().cast("bigint")}
        )
    alone = F.col("__part").isNull()
    records = lines.withColumns(
        {
            "line": F.when(alone, F.col("line")).otherwise(F.col("__text")),
            "__n_fields": F.when(alone, F.col("__n_fields")).otherwise(F.col("__text_fields")),
        }
    ).where("line is not null")
    parsed = _store_records(records, found, scratch, RECORD_FIELD_PATTERN, convert)
    kept = number_lines(stored, root, parsed).where("line_no > 1")
    overlong = number_lines(stored, root, records.where(F.col("__n_fields") > len(found)))
    unclosed = number_lines(stored, root, joined.where("unclosed"))
    quarantined = _quarantined(overlong, "too_long").unionByName(_quarantined(unclosed, "unclosed_quote"))
    return kept, quarantined, found


def index_records(records: DataFrame, start: int = 0) -> DataFrame:
    """Add ``index``: the record's position among all kept ones, by file name, then line."""
    shifts = split_shifts(records, RECORD_SPLIT, "__record")
    return ordinal_of_stored(records, shifts, RECORD_SPLIT, "__record", "index", start)


def read_csv_records(
    spark: SparkSession,
    root: str,
    pattern: str = "*.csv",
    names: Sequence[str] | None = None,
    scratch: Scratch | None = None,
    across_lines: bool = False,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Read CSV files with a header into STRING columns, with provenance.

    Returns ``(kept, quarantined, names)``. ``kept`` has ``file_name``, ``line_no``, the
    raw ``line``, one STRING column per header name and the stored positions that
    :func:`index_records` uses; blank lines are left out, short ones padded, empty fields
    are NULL and all other text, markers included, is kept. ``quarantined`` holds the lines
    with more fields than the header. ``names`` fixes the header instead of reading it;
    every file's header must match it either way. With ``across_lines`` a record goes on over a
    line break inside quotes.
    """
    return records_of_text(scan_text(spark, root, pattern), root, scratch or Scratch(spark), names, across_lines)


def records_of_text(
    tagged: DataFrame,
    root: str,
    scratch: Scratch,
    names: Sequence[str] | None = None,
    across_lines: bool = False,
    convert: Convert | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """:func:`read_csv_records` for tagged lines, such as those of one stream batch.

    ``convert`` changes the columns of the parsed records before they are stored, so that later
    passes need not do it again. It sees the header lines too.
    """
    if across_lines:
        stored = store_lines(tagged, scratch, RECORD_FIELD_PATTERN)
        return records_across_lines(stored, root, scratch, names, convert)
    return records_of_lines(store_lines(tagged, scratch), root, scratch, names, convert)


def read_csv_multiline(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file whose quoted fields may hold line breaks, as STRING columns.

    Spark's CSV reader with ``multiLine``: a record ends at a line break outside quotes,
    doubled quotes inside quotes are one quote, the (possibly quoted) header names the
    columns. Empty fields are NULL; all other text, blanks included, is kept.
    """
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
