"""File sources besides the Parquet table sets: label sheets as CSV, project-id request files,
stored SQL queries and newline-delimited JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from canopy.operators.joins import sized_side

# Cell order of a label sheet row as the label job reads it, and the shorter five-cell layout
# (label fourth) that older sheets use.
SHEET_CELLS = ["projectid", "resource", "resourceid", "sub_resource", "sub_resource_id", "zone", "label"]
SHORT_SHEET_CELLS = ["projectid", "resource", "resourceid", "label", "zone"]


def is_header(flag) -> bool:
    """Header setting of a sheet: on when it starts with ``y`` or ``Y`` (after trimming)."""
    return flag is not None and str(flag).strip().lower().startswith("y")


def with_line_numbers(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Number rows 1..n in file order (file path, then position in the file), distributed.

    Each file split counts its rows and notes its first row id; a running sum over the table
    of splits (one row per split, so one task handles it) gives every split's offset, which is
    joined back to its rows. No step moves the rows themselves to one task.
    """
    base = df.select("*", F.col("_metadata.file_path").alias("_f"),
                     F.col("_metadata.file_block_start").alias("_b"),
                     F.monotonically_increasing_id().alias("_m"))
    splits = base.groupBy("_f", "_b").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    before = Window.orderBy("_f", "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = base.join(sized_side(offsets.select("_f", "_b", "_m0", "_off")), ["_f", "_b"])
    return numbered.withColumn(name, (F.col("_off") + F.col("_m") - F.col("_m0") + 1).cast("bigint")) \
        .drop("_f", "_b", "_m", "_m0", "_off")


def scan_label_sheet(spark: SparkSession, path: str, header=None, layout: list[str] | None = None) -> DataFrame:
    """Read a label sheet exported as CSV: every cell a string, header skipped when the
    header setting is on, blank lines skipped, ``line_no`` in sheet order.

    ``layout`` lists the cell names in file order (default the seven-cell layout; pass
    ``SHORT_SHEET_CELLS`` for five-cell sheets). Missing cells come out NULL.
    """
    cells = layout or SHEET_CELLS
    schema = StructType([StructField(c, StringType()) for c in cells])
    raw = (spark.read.schema(schema).option("header", is_header(header))
           .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    numbered = with_line_numbers(raw)
    cols = [F.col("line_no")] + [(F.col(c) if c in cells else F.lit(None).cast("string")).alias(c)
                                 for c in SHEET_CELLS]
    return numbered.select(*cols)


def scan_project_ids(spark: SparkSession, path: str | None = None, project_id: str | None = None) -> DataFrame:
    """Requested project ids: one given id, or a text file with one id per line (trimmed,
    blank lines dropped, each id once)."""
    from canopy.operators.hierarchy import requested_ids

    if project_id is not None:
        return spark.createDataFrame([(project_id.strip(),)], "projectid string")
    return requested_ids(spark.read.text(path), "value")


def read_sql_text(spark: SparkSession, path: str) -> str:
    """The text of a stored SQL file, newlines kept (``--`` comments stay line comments)."""
    return spark.read.text(path, wholetext=True).first()[0]


def scan_query_source(spark: SparkSession, query: str, views: dict[str, DataFrame]) -> DataFrame:
    """Run a stored SQL query over the given DataFrames, each registered as a temporary view."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def load_ndjson(spark: SparkSession, path: str, target: str, schema: StructType | str | None = None) -> DataFrame:
    """Append newline-delimited JSON files to a Parquet table, detecting the schema unless one
    is given; returns the rows loaded."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    rows = reader.json(path)
    rows.write.mode("append").parquet(target)
    return rows
