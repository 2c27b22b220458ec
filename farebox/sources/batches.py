"""Tables that grow by numbered batches, and the log of what counts in them.

Each batch is a partition of its own (``batch_id``) in the table's folder, written once. Files
are never changed after that. To pack small files together, or to put other rows in a month's
place, the new rows go to a new folder, a segment. One small row in the log, written last, then
says which segments count and which batches and months they stand in for. Readers therefore see
a table before or after such a change, and a stopped change is never seen. Streams follow the
table's own folder, where only new batches arrive.

Replaced files stay on disk. Delete them once no reader or stream needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.sources.tables import COMPRESSION, append_table, read_table

# Rows of a packed file: some hundred megabytes of trips.
ROWS_PER_FILE = 10_000_000

LOG_SCHEMA = (
    "number long, withdrawn array<string>, segments array<struct<"
    "table: string, folder: string, after: long, through: long, without: array<int>, rows: long>>"
)


@dataclass(frozen=True)
class BatchTable:
    """A table's folder, its columns with ``batch_id``, and the pickup month (yyyymm) of a row."""

    path: str
    schema: StructType
    month: Column

    def batches(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, self.schema)


@dataclass(frozen=True)
class Segment:
    """Rows that stand in for the batches after ``after`` up to ``through``, except for the months
    in ``without``. An empty ``folder`` means those batches themselves."""

    table: str
    folder: str
    after: int
    through: int
    without: list[int]
    rows: int


@dataclass(frozen=True)
class Layout:
    """What counts at present: segments per table, and landed files taken back."""

    number: int = 0
    withdrawn: list[str] = field(default_factory=list)
    segments: list[Segment] = field(default_factory=list)

    def of(self, name: str) -> list[Segment]:
        return [s for s in self.segments if s.table == name]

    def covered(self, name: str) -> int:
        """The last batch that a segment stands in for."""
        return max((s.through for s in self.of(name)), default=-1)


def read_layout(spark: SparkSession, log: str) -> Layout:
    """The latest state in the log; without any, all batches count as they are."""
    row = read_table(spark, log, StructType.fromDDL(LOG_SCHEMA)).orderBy(F.desc("number")).first()
    return Layout(row.number, row.withdrawn, [Segment(*s) for s in row.segments]) if row else Layout()


def switch_layout(spark: SparkSession, log: str, layout: Layout) -> None:
    """Make ``layout`` count from now on, by appending one file to the log."""
    segments = [(s.table, s.folder, s.after, s.through, s.without, s.rows) for s in layout.segments]
    row = spark.createDataFrame([(layout.number + 1, layout.withdrawn, segments)], LOG_SCHEMA)
    append_table(row.coalesce(1), log)


def _segment_rows(spark: SparkSession, table: BatchTable, segment: Segment) -> DataFrame:
    if segment.folder:
        rows = spark.read.schema(table.schema).parquet(segment.folder)
    else:
        rows = table.batches(spark).where((F.col("batch_id") > segment.after) & (F.col("batch_id") <= segment.through))
    return rows.where(~table.month.isin(segment.without)) if segment.without else rows


def read_batches(spark: SparkSession, name: str, table: BatchTable, layout: Layout) -> DataFrame:
    """The rows of ``table`` that count, with ``batch_id``."""
    rows = table.batches(spark)
    segments = layout.of(name)
    if not segments:
        return rows
    later = rows.where(F.col("batch_id") > layout.covered(name))
    return reduce(DataFrame.unionByName, [_segment_rows(spark, table, s) for s in segments], later)


def count_files(rows: DataFrame) -> int:
    """Data files that reading ``rows`` takes in."""
    return rows.select(F.input_file_name().alias("file")).distinct().count()


def replace_months(
    spark: SparkSession, tables: Mapping[str, BatchTable], layout: Layout, through: int, months: Sequence[int], rows: Mapping[str, DataFrame]
) -> Layout:
    """``layout`` with ``rows`` in place of everything that the batches up to ``through`` hold in
    ``months``. The rows are written here; switch to the result to make them count."""
    segments = []
    for name, table in tables.items():
        own = layout.of(name)
        if layout.covered(name) < through:
            own.append(Segment(name, "", layout.covered(name), through, [], 0))
        segments += [replace(s, without=sorted({*s.without, *months})) for s in own]
        folder = f"{table.path}_segments/{uuid.uuid4().hex[:12]}"
        tagged = rows[name].withColumn("batch_id", F.lit(through).cast("long")).select(*table.schema.fieldNames())
        tagged.hint("rebalance").write.option("compression", COMPRESSION).parquet(folder)
        segments.append(Segment(name, folder, through, through, [], spark.read.schema(table.schema).parquet(folder).count()))
    others = [s for s in layout.segments if s.table not in tables]
    return replace(layout, segments=others + segments)


def pack_batches(spark: SparkSession, name: str, table: BatchTable, log: str, through: int, order: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite the small files of the batches up to ``through`` as few large ones.

    Rows are sorted by ``order`` over all files, so a reader of few months skips most of them, and
    months with few rows share a file. Older segments are rewritten along only while they fill no
    file or are at most twice as large as what follows them, so a large table isn't copied for
    every small load.
    Nothing changes unless there are fewer files afterwards.
    """
    layout = read_layout(spark, log)
    segments = layout.of(name)
    last = layout.covered(name)
    parts = []
    if last < through:
        tail = Segment(name, "", last, through, [], 0)
        parts.append(replace(tail, rows=_segment_rows(spark, table, tail).count()))
    while segments and (not parts or segments[-1].rows <= max(rows_per_file, 2 * sum(p.rows for p in parts)) or not segments[-1].folder):
        parts.insert(0, segments.pop())
    rows = reduce(DataFrame.unionByName, [_segment_rows(spark, table, p) for p in parts]) if parts else None
    total = rows.count() if parts else 0
    files = max(1, -(-total // rows_per_file))
    if not total or count_files(rows) <= files:
        return
    folder = f"{table.path}_segments/{uuid.uuid4().hex[:12]}"
    rows.repartitionByRange(files, *order).sortWithinPartitions(*order).write.option("compression", COMPRESSION).parquet(folder)
    packed = Segment(name, folder, min(p.after for p in parts), max(p.through for p in parts), [], total)
    others = [s for s in layout.segments if s.table != name]
    switch_layout(spark, log, replace(layout, segments=others + segments + [packed]))
