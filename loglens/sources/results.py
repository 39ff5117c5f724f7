"""Result tables kept as CSV files: model comparisons and evaluation curves.

Files written at different times can have other columns, or the same ones in
another order.  Each file's own header says where a column is, so a folder of
files is read in one scan and still matched by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from loglens.constants import COMPARISON_COLUMNS
from loglens.functions.scalars import lenient_double, lenient_long
from loglens.session import materialize
from loglens.sources.archive import typed_comparisons

# Columns of a file that are looked at; result files have at most 22.
MAX_COLUMNS = 64
CELLS = ", ".join(f"c{i} string" for i in range(MAX_COLUMNS))
# Reads and writes quotes, line ends and blanks inside cells unchanged, and tells empty text from null.
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
RUN_FILE = r"/([^/]+)/run_([0-9]+)_[^/]*$"
CURVE_FILES = {"roc": ("run_*_roc_curve_data.csv", "fpr", "tpr", "roc_auc"), "pr": ("run_*_pr_curve_data.csv", "recall", "precision", "pr_auc")}


def _headers(reader: DataFrameReader, path: str, cell_options: dict[str, str]) -> DataFrame:
    """Rows (file, names): the cells of each file's first record, the only one that is split into cells.

    With a single column asked for, Spark gives any record that has more cells as text in ``record``.
    """
    records = reader.schema("cell string, record string").csv(path, header=False, columnNameOfCorruptRecord="record")
    # Records of one file are read in order, so the first one is the header.
    first = records.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), F.struct("cell", "record").alias("first"))
    first = first.groupBy("file").agg(F.min_by("first", "at").alias("first"))
    split = first.select("file", "first", F.from_csv("first.record", CELLS, cell_options).alias("cells"))
    names = F.when(F.col("first.record").isNull(), F.array("first.cell")).otherwise(F.array(*[f"cells.c{i}" for i in range(MAX_COLUMNS)]))
    return split.select("file", F.transform(names, lambda n: F.trim(F.replace(n, F.lit("\ufeff"), F.lit("")))).alias("names"))


def read_csv_by_name(spark: SparkSession, path: str, columns: Sequence[str], name_pattern: str | None = None, required: str = "model") -> DataFrame:
    """Rows (file, columns...) of a CSV file or of all files below a folder, every cell as text.

    A column that a file lacks is null in its rows.  Files without a column
    ``required`` are skipped, as are empty and unreadable ones.
    ``name_pattern`` chooses files by their name, such as ``run_*.csv``.
    The headers are read at once and kept in the checkpoint folder.
    """
    # Unquoted emptiness is null; no cell can hold this mark otherwise.
    cell_options = CSV_OPTIONS | {"nullValue": "\x00null"}
    reader = spark.read.options(**cell_options).options(recursiveFileLookup="true", ignoreCorruptFiles="true")
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    # Chosen after they are kept: a filter before that would split each header many times.
    headers = materialize(_headers(reader, path, cell_options)).where(F.array_contains("names", required))
    # Spark takes long over cells that a record lacks, so none are asked for behind the last column that is wanted.
    last = F.greatest(F.lit(1), *[F.array_position("names", F.lit(c)) for c in columns])
    width = headers.agg(F.max(last)).first()[0] or 1
    rows = reader.schema(CELLS).csv(path, header=True).select(F.col("_metadata.file_path").alias("file"), F.array(*[f"c{i}" for i in range(width)]).alias("cells"))
    # Compressed, rows look small enough to be copied to every task, which would leave the join to the few tasks of the headers.
    rows = rows.join(headers.hint("merge"), "file")

    def cell(name: str) -> Column:
        return F.get("cells", F.array_position("names", F.lit(name)) - 1).alias(name)

    return rows.select("file", *map(cell, columns))


def _with_run(rows: DataFrame) -> DataFrame:
    """Scenario and run taken from ``<scenario>/run_<run>_<kind>.csv``; rows of other files are dropped."""
    # A path is an URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    run = F.regexp_extract(path, RUN_FILE, 2).try_cast("int")
    return rows.select(F.regexp_extract(path, RUN_FILE, 1).alias("scenario"), run.alias("run"), *rows.columns).where("run is not null")


def read_comparison_csv(spark: SparkSession, path: str) -> DataFrame:
    """A model-comparison CSV (or a folder of them) as typed comparison rows."""
    return typed_comparisons(read_csv_by_name(spark, path, COMPARISON_COLUMNS)).select(*COMPARISON_COLUMNS)


def read_run_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison rows of all ``<folder>/<scenario>/run_<run>_model_comparison.csv``, with scenario and run."""
    rows = _with_run(read_csv_by_name(spark, folder, COMPARISON_COLUMNS, "run_*_model_comparison.csv"))
    return typed_comparisons(rows).where("model is not null").select("scenario", "run", *COMPARISON_COLUMNS)


def read_run_curves(spark: SparkSession, folder: str, curve: str) -> DataFrame:
    """The points of all ``run_<run>_roc_curve_data.csv`` or ``..._pr_curve_data.csv`` below ``<folder>/<scenario>``.

    ``curve`` is ``roc`` or ``pr``.  Cells that are no number are null; the point stays.
    """
    pattern, x, y, area = CURVE_FILES[curve]
    rows = _with_run(read_csv_by_name(spark, folder, ["model", "point_index", x, y, area], pattern))
    numbers = [lenient_long("point_index").alias("point_index"), *[lenient_double(c).alias(n) for c, n in ((x, "x"), (y, "y"), (area, "area"))]]
    return rows.where("model is not null").select("scenario", "run", "model", *numbers, F.col("file").alias("source_file"))


def read_archived_curves(spark: SparkSession, folder: str, curve: str) -> DataFrame:
    """Curve points written by ``archive_runs`` (``roc`` or ``pr``), with scenario, run and source file."""
    points = spark.read.option("basePath", f"{folder}/{curve}").parquet(f"{folder}/{curve}")
    return points.where(F.col("model").isNotNull()).select(
        "scenario",
        F.col("run").cast("int"),
        "model",
        "point_index",
        "x",
        "y",
        "area",
        F.col("_metadata.file_path").alias("source_file"),
    )
