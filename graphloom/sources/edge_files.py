"""Friendship edge files: validation, quarantine and loading.

Edge files are exports of ``src<TAB>dst`` lines.  They arrive either as text
files or as a line table ``(file_name, line_no, line)``.  A file is loadable
only when every one of its lines is good (see ``graphloom.functions.edge_lines``);
a single bad line makes the whole file suspect, so loading skips it entirely.

Per-file checks are plain aggregates keyed by file name, so a file holding a
third of all lines is still counted by partial aggregation on every executor
instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.edge_lines import bad_line_reason, checked_id, field_id
from graphloom.operators.graph import symmetrize

FILE_REPORT_COLUMNS = (
    "file_name",
    "n_lines",
    "n_bad",
    "first_bad_line_no",
    "first_bad_line",
    "loadable",
)


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text edge files under ``path`` with the file each came from."""
    return spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line")
    )


def read_edge_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line)`` of all text files below ``folder``, which names are relative to.

    On disk a line ends at a line feed, a carriage return or both, so neither is part of a line.
    An empty file has no rows.  Files whose name begins with a dot or an underscore are left out,
    as Spark takes them for its own."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    base = path.getFileSystem(conf).makeQualified(path).toUri().getPath().rstrip("/") + "/"

    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    # The path is written as a URL, in which a plus sign stands for itself.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return lines.select(F.substring_index(whole, base, -1).alias("file_name"), F.col("value").alias("line"))


def file_arcs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each file of ``(file_name, line)`` rows, and the distinct arcs of each file
    without a bad line as ``(file_name, src, dst)``.

    The report has ``file_name``, ``n_lines`` and ``n_bad``."""
    line = F.col("line")
    checked = lines.select(
        "file_name",
        bad_line_reason(line).isNotNull().alias("is_bad"),
        field_id(line, 0).alias("src"),
        field_id(line, 1).alias("dst"),
    )
    report = checked.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("is_bad").alias("n_bad"))
    good = checked.join(report.where("n_bad = 0").select("file_name"), "file_name", "left_semi")
    ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return report, good.select("file_name", F.inline(ways)).distinct()


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Distinct undirected arcs of the text edge files under ``path``.

    Fails the job, quoting the line, if any line is bad."""
    return parse_edge_lines(spark.read.text(path).select(F.col("value").alias("line")))


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Arcs ``(src, dst, weight)`` of a line table whose every line must be good."""
    line = F.col("line")
    edges = lines.select(checked_id(line, 0).alias("src"), checked_id(line, 1).alias("dst"))
    return symmetrize(edges)


def load_edge_file(lines: DataFrame, file_name: str) -> DataFrame:
    """Arcs of one file of a line table; a bad line fails the job."""
    return parse_edge_lines(lines.where(F.col("file_name") == F.lit(file_name)))


def quarantine_edge_lines(lines: DataFrame) -> DataFrame:
    """Every bad line with its file, position and the first reason that applies."""
    return (
        lines.select("file_name", "line_no", "line", bad_line_reason(F.col("line")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def validate_edge_files(lines: DataFrame) -> DataFrame:
    """One row per file: line count, bad-line count, first bad line and loadability."""
    bad = bad_line_reason(F.col("line")).isNotNull()
    first_bad = F.min(F.when(bad, F.struct(F.col("line_no").alias("no"), F.col("line").alias("text"))))
    return (
        lines.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(bad).alias("n_bad"),
            first_bad.alias("first_bad"),
        )
        .select(
            "file_name",
            "n_lines",
            "n_bad",
            F.col("first_bad.no").alias("first_bad_line_no"),
            F.col("first_bad.text").alias("first_bad_line"),
            (F.col("n_bad") == 0).alias("loadable"),
        )
    )


def load_clean_edge_files(lines: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Distinct undirected arcs of all loadable files; files with a bad line add nothing.

    ``report`` is the result of ``validate_edge_files`` when the caller already
    has it (for example to log skipped files)."""
    if report is None:
        report = validate_edge_files(lines)
    # One row per file.  Adaptive execution sees its real size after the
    # aggregate runs and turns the semi-join into a broadcast when it is small.
    loadable = report.where("loadable").select("file_name")
    good = lines.join(loadable, "file_name", "left_semi")
    line = F.col("line")
    edges = good.select(field_id(line, 0).alias("src"), field_id(line, 1).alias("dst"))
    return symmetrize(edges)


def skipped_files(report: DataFrame) -> DataFrame:
    """Files of a validation report that loading leaves out."""
    return report.where(~F.col("loadable")).select("file_name", "n_bad", "first_bad_line_no", "first_bad_line")
