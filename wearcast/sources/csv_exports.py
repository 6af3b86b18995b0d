"""CSV export files, in a folder or stored one per row: parse them into typed readings.

Files differ in column order (and some carry extra columns), so columns are bound by the
header *name* of each file, never by position, and a line may have any number of fields.
All of it runs JVM-side. A folder is read in splits, so a large file is spread over many
tasks; a small table with a row per split holds each file's header and line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.session import materialize
from wearcast.sources.readings import nan_to_null
from wearcast.spec import MEASURES

# Field values read as missing, the usual CSV missing-value tokens of pandas.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A field after its comma: in quotes, where a quote is doubled, or plain. The quantifiers
# never give back what they took, so a line of any length needs neither stack nor retries.
FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'

TS_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$"
TARGETS = ("timestamp", "machine_id", *MEASURES, "failure_event_occurred")


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line, without the quotes around them; a doubled quote stands for one."""
    def unquoted(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.char_length(field) - 2)
        quoted = field.startswith('"') & field.endswith('"') & (F.char_length(field) > 1)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)), unquoted)


def known(value: Column) -> Column:
    """``value``, or NULL where it is a missing-value token."""
    return F.when(~value.isin(*NA_TOKENS), value)


def wall_clock(text: Column) -> Column:
    """``YYYY-MM-DD`` T or space ``HH:MM:SS`` with optional fraction, as timestamp_ntz.

    The fraction is kept to the microsecond; anything else is NULL.
    """
    date = F.regexp_extract(text, TS_PATTERN, 1)
    time = F.regexp_extract(text, TS_PATTERN, 2)
    frac = F.substring(F.regexp_extract(text, TS_PATTERN, 3), 1, 7)
    s = F.concat(date, F.lit(" "), time, frac)
    return F.when(text.rlike(TS_PATTERN), s.try_cast("timestamp_ntz"))


def whole_number(text: Column) -> Column:
    """An integer, also where it is written with a fraction of zero."""
    number = text.try_cast("double")
    return F.coalesce(text.try_cast("int"), F.when(number == F.floor(number), number.cast("int")))


def header_positions(files: DataFrame, header: Column, keep: list[str], names: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` and ``_at``: where each of ``names`` stands in a header line, from 1; 0 where it doesn't."""
    named = files.select(*keep, csv_fields(header).alias("_names"))
    return named.select(*keep, F.array(*[F.array_position("_names", F.lit(name)).cast("int") for name in names]).alias("_at"))


def named_fields(lines: DataFrame, keep: list[str], names: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` and, for each of ``names``, the field's text in ``_line`` at its place in ``_at``."""
    values = lines.select(*keep, "_at", csv_fields(F.col("_line")).alias("_values"))

    def field(k: int) -> Column:
        at = F.col("_at")[k]
        return known(F.when(at > 0, F.try_element_at("_values", at)))

    return values.select(*keep, *[field(k).alias(name) for k, name in enumerate(names)])


def _typed(fields: DataFrame, keep: list[str]) -> DataFrame:
    return fields.select(
        *keep, wall_clock(F.col("timestamp")).alias("timestamp"), "machine_id",
        *[nan_to_null(F.col(m).try_cast("double")).alias(m) for m in MEASURES],
        whole_number(F.col("failure_event_occurred")).alias("failure_event_occurred"))


def parse_exports(exports: DataFrame, id_col: str = "export_id", content: str = "content") -> DataFrame:
    """One typed reading per data line of every export file that is stored as a row.

    Output: export_id, line_no (1 = first line after the header), timestamp,
    machine_id, the five measures and failure_event_occurred. Missing-value
    tokens and NaN become NULL; re-uploaded files count separately.
    """
    files = exports.select(F.col(id_col), F.split(F.col(content), "\r?\n").alias("_lines"))
    files = header_positions(files, F.col("_lines")[0], [id_col, "_lines"], TARGETS)  # once per file
    lines = files.select(id_col, "_at", F.posexplode("_lines").alias("line_no", "_line"))
    body = lines.filter((F.col("line_no") > 0) & (F.col("_line") != ""))
    return _typed(named_fields(body, [id_col, "line_no"], TARGETS), [id_col, "line_no"])


def folder_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All lines of the files below ``folder``, and a table of the splits that they are read in.

    Lines have ``file_name`` (the path below ``folder``), ``_split``, ``_row`` and ``_line``. A
    split has ``file_name``, ``_split``, ``header`` (the first line of its file) and ``_shift``:
    ``_row + _shift`` is the number of a line in its file, the header being 0. Spark leaves
    out files whose name starts with a dot or an underscore.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    # file paths are given as addresses, in which a plus sign stands for itself
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.substring_index(file_path, root.rstrip("/") + "/", -1).alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"), F.regexp_replace("value", r"\r\z", "").alias("_line"))
    splits = lines.groupBy("file_name", "_split").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"), F.min_by("_line", "_row").alias("_line"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    file = Window.partitionBy("file_name").orderBy("_split")
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    return lines, materialize(splits.select("file_name", "_split", F.first("_line").over(file).alias("header"), (before - F.col("_first")).alias("_shift")), "splits")


def folder_fields(lines: DataFrame, splits: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``file_name``, ``line_no`` and the text of each of ``names`` for every data line of ``folder_lines``."""
    placed = header_positions(splits, F.col("header"), ["file_name", "_split", "_shift"], names)
    rows = lines.join(placed, ["file_name", "_split"]).withColumn("line_no", (F.col("_row") + F.col("_shift")).cast("int"))
    return named_fields(rows.filter((F.col("line_no") > 0) & (F.col("_line") != "")), ["file_name", "line_no"], names)


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of every CSV file in ``folder`` and its subfolders.

    As ``parse_exports``, with ``file_name`` (the path below ``folder``) in place of the export id.
    """
    return _typed(folder_fields(*folder_lines(spark, folder), TARGETS), ["file_name", "line_no"])
