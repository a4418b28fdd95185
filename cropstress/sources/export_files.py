"""Pipe-delimited metric export files.

Format: UTF-8, header ``ts|date|type|location|sub_location|sub_sub_location|crop|value``,
one line per row. A field containing ``|`` or ``"`` is wrapped in double quotes with
inner quotes doubled; no other field is quoted. An empty label is an empty field;
a null value is an empty field.

Parsing is done with built-in regular expressions on the JVM, line by line, so any
number of files and lines is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropstress.operators.ordering import number_rows
from cropstress.operators.warehouse import EXPORT_ORDER
from cropstress.schemas import LABELS, METRIC_COLUMNS
from cropstress.session import materialize, work_dir
from cropstress.sources.tables import spread

HEADER = "|".join(METRIC_COLUMNS)
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# One field: quoted (inner quotes doubled) or a run without pipes and quotes.
_FIELD = r'"(?:[^"]|"")*+"|[^|"]*+'
_LINE = rf"^(?:{_FIELD})(?:\|(?:{_FIELD}))*+\z"
_FIELDS = rf"(?:^|\|)({_FIELD})"
_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_NUMBER = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def quote_field(col) -> F.Column:
    """Wrap a label in quotes when it holds a pipe or a quote; null becomes ''."""
    c = F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))
    needs = c.contains("|") | c.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def format_line(ts="ts", date="date", value="value") -> F.Column:
    """One export line from the eight metric columns."""
    return F.concat_ws(
        "|",
        # a stamp has no zone, so it is cut as text rather than formatted in the session's zone
        F.substring(F.col(ts).cast("timestamp_ntz").cast("string"), 1, 19),
        F.date_format(date, DATE_FORMAT),
        *[quote_field(c) for c in LABELS],
        F.coalesce(F.col(value).cast("string"), F.lit("")),
    )


def export_lines(rows: DataFrame) -> DataFrame:
    """``(line_no, line)``: the header as line 1, then one line per row in export
    order (run stamp, then business key)."""
    numbered = number_rows(rows, EXPORT_ORDER, start=2, name="line_no")
    body = numbered.select("line_no", format_line().alias("line"))
    header = rows.sparkSession.createDataFrame([(1, HEADER)], "line_no BIGINT, line STRING")
    return header.unionByName(body)


def write_export_file(lines: DataFrame, path: str) -> None:
    """Write the lines, in ``line_no`` order, as one UTF-8 text file under ``path``.

    The lines are sorted in parallel and kept in the checkpoint folder. The task that writes
    the file takes the sorted partitions one after the other, so it holds none in memory.
    """
    work_dir(lines.sparkSession)
    ordered = lines.orderBy("line_no").select("line").checkpoint()
    ordered.coalesce(1).write.mode("overwrite").text(path)


def read_export_files(spark, path: str) -> DataFrame:
    """Export files under ``path`` as ``(file_name, line_no, line)``, numbering
    each file's lines from 1 in file order.

    A file is read in splits, so its size has no limit: lines are numbered within their
    split, and the splits before it add their line counts.
    """
    raw = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"),
        ),
        "export_lines",
    )
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = raw.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_lines"), F.min("_at").alias("_first"))
    splits = splits.select("_file", "_start", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    # one task reads a split from its first line to its last, so the ids in it have no gaps
    return raw.join(F.broadcast(splits), ["_file", "_start"]).select(
        F.element_at(F.split("_file", "/"), -1).alias("file_name"),
        (F.col("_before") + F.col("_at") - F.col("_first") + 1).cast("long").alias("line_no"), "line",
    )


def line_outcomes(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no``, ``line`` and the ``outcome`` of parsing it: the reason for
    rejecting the line, or null and its typed fields. Each line is split once."""
    text = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(
        F.col("line"))
    base = spread(lines).where(F.col("line_no") != 1).select("file_name", "line_no", "line", text.alias("_text"))

    def unquote(f):
        inner = F.replace(F.regexp_replace(f, r'^"|"$', ""), F.lit('""'), F.lit('"'))
        return F.when(f.startswith('"'), inner).otherwise(f)

    def outcome(f):
        ts_text, date_text, *labels, value_text = (F.get(f, F.lit(i)) for i in range(8))
        ts = F.when(ts_text.rlike(_TS), F.try_to_timestamp(ts_text, F.lit(TS_FORMAT)))
        date = F.when(date_text.rlike(_DATE), F.try_to_date(date_text, DATE_FORMAT))
        number = F.when(value_text.rlike(_NUMBER), value_text).cast("double")
        reason = (
            F.when(~F.col("_text").rlike(_LINE), "unbalanced quotes")
            .when(F.size(f) != 8, "field count")
            .when(ts.isNull(), "bad ts")
            .when(date.isNull(), "bad date")
            .when((value_text != "") & number.isNull(), "bad value")
        )
        named = [c.alias(name) for c, name in zip(labels, LABELS)]
        stamp = F.when(ts.isNotNull(), F.to_timestamp_ntz(ts_text, F.lit(TS_FORMAT)))
        return F.struct(reason.alias("reason"), stamp.alias("ts"), date.alias("date"), *named, number.alias("value"))

    fields = F.transform(F.regexp_extract_all(F.col("_text"), F.lit(_FIELDS), 1), unquote)
    # a lambda's variable is computed once, however often it is used
    parsed = F.element_at(F.transform(F.array(fields), outcome), 1)
    return base.where(F.col("_text") != "").select("file_name", "line_no", "line", parsed.alias("outcome"))


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(file_name, line_no, line)`` into metric rows and rejected lines.

    Line 1 of each file (the header) and blank lines are skipped; one trailing
    carriage return is dropped. Returns ``(rows, rejected)``; rows carry
    file_name and line_no, rejected lines carry their text and a reason. The lines are
    parsed once, and both tables read what that wrote.
    """
    found = materialize(line_outcomes(lines), "parsed_lines")
    rows = found.where("outcome.reason IS NULL").select("file_name", "line_no", *[f"outcome.{c}" for c in METRIC_COLUMNS])
    rejected = found.where("outcome.reason IS NOT NULL").select("file_name", "line_no", "line", "outcome.reason")
    return rows, rejected


def quarantine(rejected: DataFrame, path: str, by: str) -> None:
    """Keep rejected lines in one folder per value of the column ``by``, replacing those of
    the same values, so that a load repeated after a stop keeps each line once."""
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
