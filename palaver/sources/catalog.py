"""Locale catalogues: ``key=value`` text files, one folder per locale.

A file's locale is the name of the folder holding it (``xx`` or ``locale=xx``);
files below a ``plugins`` folder override the main catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header entries of a catalogue file that are not texts.
SKIPPED_KEYS = ["encoding", "output_encoding"]


def read_catalog(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """All catalogue files as (locale, key, text).

    Lines split on the first '='; the text is trimmed and a written '\\n' becomes a line
    break. For each (locale, key) the last line wins, plugin files over main files, and
    later files (by path) over earlier ones.
    """
    files = (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(paths)
             .select(F.col("_metadata.file_path").alias("path"), "value"))
    folder = F.regexp_extract("path", r"/(?:locale=)?([^/=]+)/[^/]+$", 1)
    lines = files.select(folder.alias("locale"), F.col("path").contains("/plugins/").alias("plugin"), "path",
                         F.posexplode(F.split("value", "\r?\n")).alias("line_no", "line"))
    return catalog_of_lines(lines, ["plugin", "path", "line_no"])


def catalog_of_lines(lines: DataFrame, order: list[str]) -> DataFrame:
    """Catalogue lines (locale, line) as (locale, key, text).

    The key is what precedes the first '='; blanks and line ends around the text go, and a
    written '\\n' in it becomes a line break. Comments, header entries and lines without '='
    hold no text. Of a locale's lines with one key the last by ``order`` wins.
    """
    text = F.regexp_replace(F.expr("substr(line, instr(line, '=') + 1)"), r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    pairs = (lines.filter(F.col("line").contains("=") & ~F.col("line").startswith("#"))
                  .select("locale", *order, F.substring_index("line", "=", 1).alias("key"),
                          F.replace(text, F.lit("\\n"), F.lit("\n")).alias("text"))
                  .filter(~F.col("key").isin(*SKIPPED_KEYS) & (F.col("key") != "")))
    return pairs.groupBy("locale", "key").agg(F.max_by("text", F.struct(*order)).alias("text"))


def catalog(locale_lines: DataFrame) -> DataFrame:
    """The catalogue held in a table of locale file lines; later files and lines win."""
    return catalog_of_lines(locale_lines, ["file_no", "line_no", "line_id"])
