"""CSV forms of the sensor tables.

Raw exports arrive as CSV text. When the files are already split into lines (a
table of file_name, line_no, line), each line is parsed with Spark's CSV parser
as a column expression, and the header of each file names its columns, so files
with columns in another order still land right. The prepared table is written
and read back as a folder of CSV parts with a header; doubles keep every bit
(Spark writes the shortest text that reads back to the same double) and
timestamps keep their microseconds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from thermoguard.functions.bands import is_valid_location
from thermoguard.functions.payload import NUMBER_TEXT
from thermoguard.sources.tables import LABELED_SCHEMA

# Field texts read as missing values, in sorted order (the usual CSV readers'
# default list of missing-value markers).
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

BYTE_ORDER_MARK = "\ufeff"
# Put behind a line to count its fields; no text file holds this control character.
END_OF_LINE = "\u0003"

# Most characters of file names and header lines, together, that are
# broadcast to every task when lines are matched with their file's header.
HEADER_BROADCAST_CHARS = 32 * 1024 * 1024

# Column of the raw exports and the names they take in the tables.
RAW_CSV_COLUMNS = ["id", "room_id", "noted_date", "temp", "out/in"]
COLUMN_NAMES = {"out/in": "out_in"}

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# What the reader gives for a quoted empty field, to tell it from a missing one.
QUOTED_EMPTY = "\u0000empty\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}

WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
}

READ_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": QUOTED_EMPTY,
    "mode": "FAILFAST",
}


def _strip(df: DataFrame) -> DataFrame:
    """Drop a leading byte-order mark and a trailing carriage return from each line."""
    line = F.col("line")
    step = df.withColumn(
        "_nb", F.when(line.startswith(BYTE_ORDER_MARK), F.expr("substring(line, 2)")).otherwise(line)
    )
    return step.withColumn(
        "line",
        F.when(F.col("_nb").endswith("\r"), F.expr("substring(_nb, 1, length(_nb) - 1)")).otherwise(F.col("_nb")),
    ).drop("_nb")


def missing_to_null(text: Column) -> Column:
    return F.when(text.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(text)


def _with_headers(lines: DataFrame, width: int | None = None) -> DataFrame:
    """CSV lines with their fields and those of their file's header.

    Adds ``names`` and ``values``, arrays of texts, and ``short``: whether the line has
    fewer fields than the header. Absent fields are null.
    """
    stripped = _strip(lines.select("file_name", "line_no", "line"))
    headers = stripped.where(F.col("line_no") == 1)
    stats = headers.agg(
        F.sum(F.length("file_name") + F.length("line")).alias("header_chars"),
        F.max(F.size(F.split(F.col("line"), ",", -1))).alias("width"),
    ).first()
    if width is None:
        width = max(int(stats["width"] or 0), len(RAW_CSV_COLUMNS))
    opts = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000", "emptyValue": ""}

    def fields(line: Column, width: int) -> Column:
        parsed = F.from_csv(line, ", ".join(f"c{i} string" for i in range(width)), opts)
        return F.array(*[parsed[f"c{i}"] for i in range(width)])

    def n_fields(line: Column) -> Column:
        """Where a mark put behind the line ends up; an open quote takes it into the last field."""
        marked = fields(F.concat(line, F.lit("," + END_OF_LINE)), width + 1)
        own = F.array_position(marked, F.lit(END_OF_LINE)) - 1
        joined = F.array_position(F.transform(marked, lambda x: F.coalesce(x.contains(END_OF_LINE), F.lit(False))), F.lit(True))
        return F.when(own >= 0, own).when(joined > 0, joined).otherwise(width + 1)

    header_names = headers.select("file_name", fields(F.col("line"), width).alias("names"), n_fields(F.col("line")).alias("n_names"))
    # Headers are one row per file. While their text stays under
    # HEADER_BROADCAST_CHARS they are broadcast, so the lines never shuffle and
    # a file holding most of the lines is parsed by as many tasks as its lines
    # fill. Beyond that the join shuffles on file_name, and adaptive execution
    # splits the partitions of oversized files (each split meets a copy of its
    # one header row).
    if (stats["header_chars"] or 0) <= HEADER_BROADCAST_CHARS:
        header_names = F.broadcast(header_names)
    values = stripped.withColumn("values", fields(F.col("line"), width)).withColumn("n_values", n_fields(F.col("line")))
    return values.join(header_names, "file_name").withColumn("short", F.col("n_values") < F.col("n_names"))


def _field(name: str) -> Column:
    """The text of a named field; null when it is absent or a missing-value token."""
    pos = F.array_position(F.col("names"), F.lit(name))
    return missing_to_null(F.when(pos > 0, F.element_at(F.col("values"), pos.cast("int"))))


IS_DATA = "line_no > 1 AND length(line) > 0"


def export_texts(lines: DataFrame, width: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` and the columns of raw readings as texts, from CSV lines (see ``parse_export_lines``)."""
    fields = [_field(name).alias(COLUMN_NAMES.get(name, name)) for name in RAW_CSV_COLUMNS]
    return _with_headers(lines, width).where(IS_DATA).select(*keep, *fields)


def parse_export_lines(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Raw readings (id, room_id, noted_date, temp, out_in) from CSV lines.

    ``lines`` holds (file_name, line_no, line); line 1 of each file is its
    header. Quotes and doubled quotes follow the CSV rules, blank lines are
    skipped, absent trailing fields are null and the missing-value tokens are
    null in every field. ``width`` is the most fields a line may hold; by
    default it is the widest header.
    """
    return export_texts(lines, width).withColumn("temp", finite_number(F.col("temp")))


def finite_number(text: Column) -> Column:
    """The number that a text writes in plain or exponent form, or null."""
    number = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def audit_export_files(lines: DataFrame) -> DataFrame:
    """Per file: data lines, and how many have unusable temperatures or locations or are cut off.

    Files without data lines have only zeros.
    """
    temp, location = _field("temp"), _field("out/in")
    faults = {
        "n_rows": F.lit(True),
        "missing_temp": temp.isNull(),
        "bad_temp": temp.isNotNull() & finite_number(temp).isNull(),
        "bad_location": ~F.coalesce(is_valid_location(location), F.lit(False)),
        "short_rows": F.col("short"),
    }
    return _with_headers(lines).groupBy("file_name").agg(
        *[F.count(F.when(F.expr(IS_DATA) & fault, 1)).alias(name) for name, fault in faults.items()]
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings from a folder of CSV export files, each with a header of its own.

    Files with the same header are read together; there are as many reads as there are
    different headers. Fields are read as text, so that every missing-value token can be
    nulled; temp is then cast to a double.
    """
    # Row ids grow along a file, so its first line has the smallest.
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"))
    first = lines.groupBy("file").agg(F.min_by("value", F.struct("row")).alias("header"))
    parts = []
    for files in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect():
        df = spark.read.options(header=True, quote='"', escape='"', nullValue="\u0000").csv(files["files"])
        names = {c.removeprefix(BYTE_ORDER_MARK): c for c in df.columns}
        cols = []
        for name in RAW_CSV_COLUMNS:
            value = missing_to_null(F.col(f"`{names[name]}`")) if name in names else F.lit(None).cast("string")
            cols.append((finite_number(value) if name == "temp" else value).alias(COLUMN_NAMES.get(name, name)))
        parts.append(df.select(*cols))
    return reduce(DataFrame.unionAll, parts)


def write_labeled_csv(df: DataFrame, path: str) -> None:
    """Write the labeled table as CSV parts with a header, replacing ``path``."""
    writer = df.select(*[f.name for f in LABELED_SCHEMA.fields]).write.mode("overwrite")
    for k, v in WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


class MissingInputError(FileNotFoundError):
    """The input folder of a job does not exist."""


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the labeled CSV folder with its fixed schema; fail if it is missing."""
    reader = spark.read.schema(LABELED_SCHEMA)
    for k, v in READ_OPTIONS.items():
        reader = reader.option(k, v)
    try:
        rows = reader.csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise MissingInputError(f"labeled table not found at {path}") from err
        raise
    texts = [c for c, t in rows.dtypes if t == "string"]
    return rows.withColumns({c: F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)) for c in texts})


# Reference SQL (DuckDB): a CSV round trip of the labeled table gives back
# exactly its rows.
LABELED_ROUND_TRIP_SQL = """
SELECT id, room_id, noted_date, temp, out_in, received_at, label, category FROM labeled_readings
"""
