"""Read and write directories of CSV files that each have their own header.

Spark's CSV reader applies one column order to all files in a scan, and one scan per file would not scale to many
files. Instead, the files are scanned together as text and each line is joined to its file's header. Cells are
comma-separated and may be double-quoted, but cannot span lines.

A dataset is either a single file `<root>/<name>` or a partition directory `<root>/file_name=<name>` whose part files
each repeat the header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from hoopcast.functions.csv_cells import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_missing,
    matches,
    split_cells,
)
from hoopcast.session import materialize
from hoopcast.sources import files

LINES_PER_PART = 500_000

_FILE_PARTITION_PREFIX = "file_name="


def write_csv_files(
    lines: DataFrame, root: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write rows of `file_name`, `line_no` and `line_text` as CSV files in a new directory.

    Large files are split into parts that are written in parallel.
    """
    lines_with_part = lines.select(
        "file_name",
        expr(f"line_no DIV {lines_per_part}").alias("part"),
        "line_no",
        "line_text",
    )
    headers = (
        lines_with_part.select("file_name", "part")
        .distinct()
        .join(lines.filter("line_no = 1"), "file_name")
    )
    (
        lines_with_part.filter("line_no > 1")
        .unionByName(headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .option("maxRecordsPerFile", 0)
        .text(root)
    )


def list_datasets(spark: SparkSession, root: str) -> list[str]:
    """List the dataset names under a data root."""
    return list(_list_dataset_paths(spark, root))


@dataclass(frozen=True)
class CsvFiles:
    """The raw lines and headers of a set of CSV files.

    Attributes:
        lines: The `path` and `line` of every non-empty line.
        headers: One row per `path`, with the `file_name`, the first `line` and its parsed cells as `header`.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, names: Sequence[str] | None = None
    ) -> CsvFiles:
        """Open one file, all files in a directory, or the named ones. Raise `FileNotFoundError` if any is missing."""
        if not files.exists(spark, root):
            raise FileNotFoundError(f"There is no file or folder {root}")
        dataset_paths = _list_dataset_paths(spark, root)
        for name in names or ():
            if name not in dataset_paths:
                raise FileNotFoundError(f"There is no file {root.rstrip('/')}/{name}")
        if names is None or set(names) == set(dataset_paths):
            paths = [files.escape_glob(root)]
        else:
            paths = [
                files.escape_glob(f"{root}/{dataset_paths[name]}")
                for name in set(names)
            ]

        # Split on line feeds only, because a quoted cell can contain a bare carriage return.
        reader = spark.read.option("lineSep", "\n")
        if any(
            entry.startswith(_FILE_PARTITION_PREFIX) for entry in dataset_paths.values()
        ):
            lines = (
                reader.schema("value string, file_name string")
                .option("basePath", root)
                .text(paths)
            )
        else:
            file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
            lines = reader.text(paths).withColumn("file_name", file_name)
        lines = lines.filter(r"value NOT IN ('', '\r')").selectExpr(
            "file_name",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS offset",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        # A file's first block is read in order by one task, so the header is the row with the lowest ID in that block.
        first_blocks = lines.filter("offset = 0").withColumn(
            "position", monotonically_increasing_id()
        )
        headers = first_blocks.groupBy("path", "file_name").agg(
            min_by("line", "position").alias("line")
        )
        return cls(
            lines.select("path", "line"),
            materialize(headers.withColumn("header", split_cells(col("line")))),
        )

    def describe(self) -> DataFrame:
        """Profile each column of each file: its 1-based position, name, inferred type, `n_rows` and `n_missing`.

        A column is "long" if all its non-missing values are integers, "double" if they are all decimal numbers, and
        "string" otherwise or if all are missing. A value is missing if it is empty, `NA` or absent from a short line.
        """
        # The scan includes each header once, so add it again with weight -1 to cancel it out of the counts.
        weighted_lines = self.lines.withColumn("weight", lit(1)).unionByName(
            self.headers.selectExpr("path", "line", "-1 AS weight")
        )
        header_widths = self.headers.selectExpr(
            "path", "file_name", "size(header) AS width"
        )
        cells = (
            weighted_lines.join(header_widths, "path")
            .withColumn("cells", split_cells(col("line")))
            .selectExpr(
                "file_name",
                "weight",
                "cells",
                "explode(sequence(1, width)) AS column_no",
            )
            .withColumn("cell", expr("try_element_at(cells, column_no)"))
        )
        cell = col("cell")
        cell_type = (
            when(is_missing(cell), "missing")
            .when(matches(cell, INTEGER_PATTERN), "long")
            .when(matches(cell, DECIMAL_PATTERN), "double")
            .otherwise("other")
        )
        count_exprs = [
            f"sum(if(kind = '{name}', weight, 0)) AS n_{name}"
            for name in ("missing", "double", "other")
        ]
        counts = (
            cells.withColumn("kind", cell_type)
            .groupBy("file_name", "column_no")
            .agg(expr("sum(weight) AS n_rows"), *map(expr, count_exprs))
        )
        column_names = self.headers.selectExpr(
            "file_name", "posexplode(header) AS (pos, column_name)"
        )
        column_names = column_names.selectExpr(
            "file_name", "pos + 1 AS column_no", "column_name"
        ).distinct()
        return column_names.join(counts, ["file_name", "column_no"]).selectExpr(
            "file_name",
            "column_no",
            "column_name",
            """CASE WHEN n_other > 0 OR n_missing = n_rows THEN 'string' WHEN n_double > 0 THEN 'double' ELSE 'long' END
               AS column_type""",
            "n_rows",
            "n_missing",
        )


def load_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load the CSV dataset `name` under a data root, using its header and the types inferred by `describe`."""
    dataset = CsvFiles.open(spark, root, [name])
    columns = sorted(dataset.describe().collect(), key=lambda column: column.column_no)
    header_lines = dataset.headers.select("path", "line")
    # A header repeated later in a file counts as data, so drop only one occurrence per file.
    repeated_headers = dataset.lines.join(
        header_lines, ["path", "line"], "left_semi"
    ).exceptAll(header_lines)
    data_lines = dataset.lines.join(
        header_lines, ["path", "line"], "left_anti"
    ).unionByName(repeated_headers)

    typed_columns = []
    for column in columns:
        cell = get("cells", column.column_no - 1)
        typed_columns.append(
            when(~is_missing(cell), cell.cast(column.column_type)).alias(
                column.column_name
            )
        )
    return data_lines.select(split_cells(col("line")).alias("cells")).select(
        typed_columns
    )


def _list_dataset_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each dataset name to its file or partition directory under `root`, skipping hidden entries."""
    visible_entries = (
        entry for entry in files.list_names(spark, root) if not files.is_hidden(entry)
    )
    return {
        (
            unquote(entry.removeprefix(_FILE_PARTITION_PREFIX))
            if entry.startswith(_FILE_PARTITION_PREFIX)
            else entry
        ): entry
        for entry in visible_entries
    }
