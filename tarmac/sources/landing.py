"""Reading landing CSV files: as files on storage, or as a table of their lines.

A landing file ``{year}.csv`` has a header line and then one flight per line,
28 comma-separated fields bound by position (no quoting).  Parsing is Spark's
own CSV parser in permissive mode with a fixed schema: an empty or unparsable
field becomes NULL and the rest of the line is kept, missing fields are NULL,
extra fields are ignored, "NaN" is a double NaN and "1234.0" is not an int.
The year comes from the file name, never from the flight date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tarmac import schema
from tarmac.functions.expressions import file_year

CSV_DDL = ", ".join(f"{n} {t.simpleString()}" for n, t in schema.CSV_FIELDS)


def parse_line(line: Column | str = "line") -> Column:
    """Struct of the 28 typed fields parsed from one CSV line."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, CSV_DDL, schema.CSV_OPTIONS)


def year_files(raw_files: DataFrame) -> DataFrame:
    """Listing rows of landing files named ``{yyyy}.csv``, with their ``year``."""
    return (raw_files.withColumn("year", file_year("path"))
            .where(F.col("year").isNotNull()))


def data_lines(raw_lines: DataFrame) -> DataFrame:
    """Lines of ``{yyyy}.csv`` files after the first, with the file's year.

    The year and the file-name rule both come from the line's own path, so no
    join with the listing is needed.
    """
    return (raw_lines.withColumn("year", file_year("path"))
            .where(F.col("year").isNotNull() & (F.col("line_no") > 1)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Fact rows from (line, year) rows: every line gives one row, headers included."""
    parsed = lines.select(parse_line("line").alias("f"), F.col("year").cast("int"))
    return parsed.select(*[F.col(f"f.{n}").alias(n) for n, _ in schema.DATA_FIELDS], "year")


def fact_rows(raw_lines: DataFrame, years=None) -> DataFrame:
    """Parsed fact rows of the landing lines, optionally only for the given years."""
    lines = data_lines(raw_lines)
    if years is not None:
        lines = lines.where(F.col("year").isin([int(y) for y in years]))
    return parse_lines(lines)


def drop_first_lines(text: DataFrame) -> DataFrame:
    """(line, year) of all lines but the first of each file; blank lines stay.

    ``text`` comes straight from a text read, batch or stream, so each split's lines are in file
    order and the first line of a file is the first one of its split at position 0.
    """
    def run(batches):
        last = None
        for b in batches:
            split = b["path"] + "|" + b["block"].astype(str)
            begins = split != split.shift(fill_value=last)
            last = split.iloc[-1] if len(split) else last
            yield b.loc[~(begins & (b["block"] == 0)), ["line", "path"]]

    lines = text.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("block"))
    return (lines.mapInPandas(run, "line string, path string")
            .select("line", file_year("path").alias("year")))


def read_csv_files(spark: SparkSession, paths: list[str] | str, **options) -> DataFrame:
    """Fact rows from landing CSV files on storage (``{yyyy}.csv`` names only).

    Exactly the first line of each file is left out and every other line gives a row, as with
    a table of lines.  The year is taken from the file name.
    """
    return parse_lines(drop_first_lines(spark.read.options(**options).text(paths)))


def parse_audit(raw_files: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Per ``{yyyy}.csv`` landing file, before loading: how clean its lines are.

    n_lines counts lines after the first; n_bad_width those without exactly
    27 commas; n_bad_fields the non-empty fields among the first 27 that the
    typed parser rejects (string fields never count); n_header_lines the lines
    equal to the file's first line.  Each line meets its file's first line
    through a join with one row per file (broadcast by adaptive execution when
    small; otherwise a shuffle join whose skewed partitions are split), and all
    four counts come from one aggregate, partial on the map side, so a very
    large file does not land in one task.  Each line is split and parsed once.
    """
    files = year_files(raw_files).select("path", "year")
    headers = raw_lines.where(F.col("line_no") == 1).select("path", F.col("line").alias("header"))
    lines = (data_lines(raw_lines).select("path", "line").join(headers, "path", "left")
             .select("path", "line", "header", F.split("line", ",", -1).alias("tokens"),
                     parse_line("line").alias("parsed")))
    bad = []
    for i, (name, dtype) in enumerate(schema.CSV_FIELDS[:27]):
        if dtype.simpleString() == "string":
            continue
        tok = F.try_element_at(F.col("tokens"), F.lit(i + 1))
        bad.append(F.when((tok != "") & F.col(f"parsed.{name}").isNull(), 1).otherwise(0))
    n_bad = bad[0]
    for b in bad[1:]:
        n_bad = n_bad + b
    commas = F.length("line") - F.length(F.regexp_replace("line", ",", ""))
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(commas != 27).alias("n_bad_width"),
        F.sum(n_bad).cast("long").alias("n_bad_fields"),
        F.count_if(F.col("line") == F.col("header")).alias("n_header_lines"))
    out = files.join(per_file, "path", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "path", "year",
        *[F.coalesce(c, zero).alias(c)
          for c in ("n_lines", "n_bad_width", "n_bad_fields", "n_header_lines")])


def read_lines(spark: SparkSession, landing_dir: str,
               glob: str = "[0-9][0-9][0-9][0-9].csv") -> DataFrame:
    """(path, line_no, line) of every file under ``landing_dir`` whose name matches ``glob``.

    Files are read as text, split like any text input.  Rows of one split come
    out consecutively and in file order, so a line's number is its position
    in its split plus the lines of the file's earlier splits; those offsets
    come from one small aggregate per split and a window over the splits of
    each file.  No file is ever read by a single task as a whole.
    """
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .text(landing_dir)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("seq"),
                    F.col("value").alias("line")))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = (text.groupBy("path", "block")
              .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    lines = text.join(splits.select("path", "block", "first_seq", "before"), ["path", "block"])
    return lines.select(
        "path", (F.col("before") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line")
