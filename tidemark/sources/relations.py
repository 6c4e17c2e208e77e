"""Read offset ranges as batch DataFrames from files, catalog tables, queries and databases."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from copy import copy

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros
from pyspark.sql.types import StructType

from tidemark.errors import DefinitionError
from tidemark.functions.basics import named, union_all
from tidemark.functions.offset_text import format_offset
from tidemark.functions.offsets import (
    is_valid_offset,
    offset_literal,
    valid_offset_or_null,
)
from tidemark.offsets.axes import (
    FloatingAxis,
    Position,
    get_axis_for_type,
    get_column_axis,
)
from tidemark.offsets.ranges import Bounds, OffsetRange
from tidemark.plans.bounds import measure_bounds, filter_by_range
from tidemark.plans.outline import HistogramBin
from tidemark.shipping import shipping_own_code
from tidemark.sources.dbapi import DatabaseScan, SqlFragment, resolve_database_schema
from tidemark.sources.dialects import prefers_jdbc
from tidemark.sources.jdbc import JdbcDatabase
from tidemark.sources.options import FORMAT, PATH, QUERY, URL, WHERE, StreamOptions
from tidemark.sources.pieces import build_bucket_count_sql, split_by_row_count
from tidemark.storage import ScratchFolder, write_table

# Plain file formats with no table metadata. Table formats handle file skipping themselves.
PLAIN_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")

# Maximum number of paths in a file filter. Above this limit, all files are scanned.
MAX_NAMED_FILES = 50_000


class Relation:
    """A source table and its offset column. The table may grow between calls."""

    def __init__(self, options: StreamOptions, schema: StructType):
        field = options.offset_field(schema)
        self.schema = schema
        self._column = field.name
        self._axis = get_axis_for_type(field.dataType)

    def refresh(self) -> None:
        """Make the latest data visible to later reads. Database reads are always up to date."""

    def close(self) -> None:
        """Release any data stored during a run. The relation remains usable."""

    def fork(self) -> Relation:
        """Return a copy that another query can poll without affecting this relation."""
        return copy(self)

    def files_in(self, wanted: OffsetRange) -> list[str]:
        """Return the files to scan for the range, as of the last `bounds` call."""
        raise DefinitionError(
            "only a folder of files can tell which of them a range touches"
        )

    def bounds(self, passed: Position | None = None) -> Bounds | None:
        """Return the current offset bounds.

        Offsets below `passed` may be ignored as long as there are offsets at or above it.
        """
        raise NotImplementedError

    def read(self, wanted: OffsetRange) -> DataFrame:
        """Read the rows in the range, including all those visible to the last `bounds` call."""
        raise NotImplementedError


class SparkRelation(Relation):
    """A relation over any batch DataFrame. Each `bounds` call reruns `load` to pick up new rows."""

    def __init__(self, options: StreamOptions, load: Callable[[], DataFrame]):
        condition = options.get(WHERE)
        self._load = (lambda: load().filter(condition)) if condition else load
        self._rows = self._load()
        super().__init__(options, self._rows.schema)

    def refresh(self) -> None:
        self._rows = self._load()

    def bounds(self, passed: Position | None = None) -> Bounds | None:
        """Compute bounds from the stream's position, if any, to avoid scanning historical data."""
        self.refresh()
        bounds = measure_bounds(self._rows_from(passed), self._column)
        return bounds if bounds or passed is None else self.bounds()

    def read(self, wanted: OffsetRange) -> DataFrame:
        return filter_by_range(self._rows, self._column, wanted)

    def _rows_from(self, floor: Position | None) -> DataFrame:
        if floor is None:
            return self._rows
        return self._rows.filter(
            named(self._column) >= offset_literal(floor, self._axis)
        )


class QueryRelation(SparkRelation):
    """A Spark SQL query, evaluated once per `bounds` call rather than once per batch.

    Pending rows are materialized in offset order, and batches are read from that result.
    """

    def __init__(self, options: StreamOptions, load: Callable[[], DataFrame]):
        super().__init__(options, load)
        self._pending: tuple[Position | None, DataFrame, ScratchFolder] | None = None

    def fork(self) -> Relation:
        forked = copy(self)
        forked._pending = None
        return forked

    def refresh(self) -> None:
        super().refresh()
        self.close()

    def close(self) -> None:
        if self._pending:
            self._pending[-1].discard()
        self._pending = None

    def bounds(self, passed: Position | None = None) -> Bounds | None:
        self.refresh()
        offset = named(self._column)
        folder = ScratchFolder(self._rows.sparkSession, "pending")
        df = (
            self._rows_from(passed)
            .filter(is_valid_offset(offset, self._axis))
            .orderBy(offset)
        )
        pending_df = write_table(df, folder.uri)
        self._pending = passed, pending_df, folder
        bounds = measure_bounds(pending_df, self._column)
        return bounds if bounds or passed is None else self.bounds()

    def read(self, wanted: OffsetRange) -> DataFrame:
        if self._pending:
            floor, pending_df, _ = self._pending
            if _floor_covers_position(floor, wanted.low):
                return filter_by_range(pending_df, self._column, wanted)
        return super().read(wanted)


class FileRelation(SparkRelation):
    """A folder of files, with offset bounds computed once per file for file skipping.

    An offset filter alone would open every file in every batch. With per-file bounds, a poll opens
    only files written since the previous poll, and a batch opens only files overlapping its range.
    A resumed stream computes bounds from its position onward, so statistics can prune older data.
    """

    def __init__(self, options: StreamOptions, load: Callable[[], DataFrame]):
        super().__init__(options, load)
        self._files: dict[str, Bounds | None] = {}
        self._floor: Position | None = None
        self._last_modified = 0

    def refresh(self) -> None:
        super().refresh()
        # Normalize local paths: listings return file:///name, while scans return file:/name.
        paths = {path.replace(":///", ":/", 1) for path in self._rows.inputFiles()}
        scan_df = self._rows_from(self._floor)
        if self._files:
            is_modified = _file_modification_time() > self._last_modified
            scan_df = scan_df.filter(
                _build_file_path_filter(paths - self._files.keys()) | is_modified
            )
        # Safe to collect: one row per file, no more than the listing already held on the driver.
        file_stats = measure_files(scan_df, self._column).collect()
        self._files = {path: self._files.get(path) for path in paths}
        for stats in file_stats:
            self._files[stats.file_path] = Bounds.parse(
                self._axis, stats.oldest, stats.newest
            )
            self._last_modified = max(self._last_modified, stats.modified)

    def bounds(self, passed: Position | None = None) -> Bounds | None:
        if not self._is_measured_from(passed):
            self._files, self._floor = {}, passed
        self.refresh()
        bounds = Bounds.around(self._files.values())
        return bounds if bounds or self._floor is None else self.bounds()

    def files_in(self, wanted: OffsetRange) -> list[str]:
        can_skip = self._is_measured_from(wanted.low)
        return (
            wanted.touched(self._axis, self._files) if can_skip else list(self._files)
        )

    def read(self, wanted: OffsetRange) -> DataFrame:
        df = super().read(wanted)
        paths = self.files_in(wanted)
        return (
            df.filter(_build_file_path_filter(paths))
            if len(paths) < len(self._files)
            else df
        )

    def _is_measured_from(self, position: Position | None) -> bool:
        return bool(self._files) and _floor_covers_position(self._floor, position)


class JdbcRelation(Relation):
    """A JDBC table or query. Bounds queries and range filters are pushed down to the database."""

    def __init__(self, spark: SparkSession, options: StreamOptions):
        self._database = JdbcDatabase(spark, options)
        self._options = options
        self._rows = self._database.table(
            options.from_clause(), **options.jdbc_partitioning()
        )
        self._oldest: Position | None = None
        super().__init__(options, self._rows.schema)
        self._offset = self._database.quoted(self._column)

    def bounds(self, passed: Position | None = None) -> Bounds | None:
        """Query the MIN and MAX offsets, or only MAX once the stream has a position.

        Each aggregate gets its own SELECT because some databases won't use an index otherwise.
        """
        axis, source = self._axis, self._options.from_clause()
        if isinstance(axis, FloatingAxis):
            source += (
                f" WHERE {self._offset} BETWEEN {axis.lowest!r} AND {axis.highest!r}"
            )
        aggregates = ("MIN", "MAX") if passed is None else ("MAX",)
        queries = (
            f"SELECT {agg}({self._offset}) AS bound FROM {source}" for agg in aggregates
        )
        bounds_df = self._database.query(" UNION ALL ".join(queries))
        values = [row[0] for row in bounds_df.select(self._as_text("bound")).collect()]
        bounds = Bounds.around(Bounds.parse(axis, value, value) for value in values)
        if bounds and passed is None:
            self._oldest = bounds.oldest
        return bounds

    def read(self, wanted: OffsetRange) -> DataFrame:
        """Read with one task and connection per sub-range. Spark handles each filter's dialect."""
        if self._options.jdbc_partitioning():
            return filter_by_range(self._rows, self._column, wanted)
        start = next(
            pos for pos in (self._oldest, wanted.low, wanted.high) if pos is not None
        )
        ranges = split_by_row_count(
            wanted, start, self._axis, self._options, self._count
        )
        return union_all(
            filter_by_range(self._rows, self._column, subrange) for subrange in ranges
        )

    def read_all(self) -> DataFrame:
        """Read the full table in parallel by offset range, including rows with invalid offsets."""
        bounds = self.bounds()
        if bounds is None:
            return self._rows
        invalid_offset_df = self._rows.filter(
            ~is_valid_offset(named(self._column), self._axis)
        )
        return self.read(OffsetRange(None, bounds.newest)).unionByName(
            invalid_offset_df
        )

    def _count(
        self, wanted: OffsetRange, splits: Sequence[Position]
    ) -> Iterator[HistogramBin]:
        limits = wanted.limits(self._axis)
        literals = self._database.literals([*limits.values(), *splits], self._axis)
        predicate = " AND ".join(
            f"{self._offset} {op} {lit}" for op, lit in zip(limits, literals)
        )
        source = f"{self._options.from_clause()} WHERE {predicate}"
        df = self._database.query(
            build_bucket_count_sql(self._offset, source, literals[len(limits) :])
        )
        for *min_max, count in df.select(
            *map(self._as_text, ("lowest", "highest")), "n"
        ).collect():
            bounds = Bounds.parse(self._axis, *min_max)
            yield HistogramBin(bounds.oldest, bounds.newest, int(count))

    def _as_text(self, name: str) -> Column:
        return format_offset(col(name).cast(self._axis.name), self._axis)


class DbApiRelation(Relation):
    """A table or query read through Python's DB-API. Only the stream's columns are fetched."""

    def __init__(
        self, spark: SparkSession, options: StreamOptions, declared: StructType | None
    ):
        source_schema = resolve_database_schema(options, declared)
        super().__init__(options, options.stream_schema(source_schema, declared))
        self._spark = spark
        self._scan = DatabaseScan(options, self.schema)

    def bounds(self, passed: Position | None = None) -> Bounds | None:
        return self._scan.bounds(passed)

    def read(self, wanted: OffsetRange) -> DataFrame:
        return self._rows_of(self._scan.pieces(wanted))

    def read_all(self) -> DataFrame:
        """Read the full table in parallel by offset range, including rows with invalid offsets."""
        bounds = self.bounds()
        partitions = (
            self._scan.pieces(OffsetRange(None, bounds.newest)) if bounds else []
        )
        return self._rows_of([*partitions, *self._scan.pieces(None)])

    def _rows_of(self, pieces: list[SqlFragment]) -> DataFrame:
        scan = self._scan

        def read_partitions(
            id_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in id_batches:
                for partition_id in batch["id"].to_pylist():
                    yield from scan.read(pieces[partition_id])

        partition_ids_df = self._spark.range(
            len(pieces), numPartitions=max(1, len(pieces))
        )
        with shipping_own_code():
            return partition_ids_df.mapInArrow(read_partitions, self.schema)


def open_database(
    spark: SparkSession, options: StreamOptions, declared: StructType | None = None
) -> JdbcRelation | DbApiRelation:
    """Open a JDBC or DB-API relation for the database given by the `url` option."""
    if prefers_jdbc(options):
        return JdbcRelation(spark, options)
    return DbApiRelation(spark, options, declared)


def open_relation(
    spark: SparkSession, options: StreamOptions, declared: StructType | None = None
) -> Relation:
    """Open the configured relation. Without a `url`, tables and queries use Spark's catalog."""
    source_type, source = options.relation()
    if source_type == PATH:
        return _open_files(spark, options, declared)
    if options.get(URL):
        return open_database(spark, options, declared)
    if source_type == QUERY:
        return QueryRelation(options, lambda: spark.sql(source))

    def load_table() -> DataFrame:
        spark.catalog.refreshTable(source)
        return spark.read.options(**options.for_reader()).table(source)

    return SparkRelation(options, load_table)


def _open_files(
    spark: SparkSession, options: StreamOptions, declared: StructType | None
) -> SparkRelation:
    path = options.get(PATH)
    file_format = options.get(FORMAT, "parquet").lower()
    reader = spark.read.format(file_format).options(**options.for_reader())
    if file_format not in PLAIN_FILE_FORMATS:
        return SparkRelation(options, lambda: reader.load(path))
    # Text formats have no embedded types to validate a declared schema against.
    use_declared = declared is not None and file_format in ("json", "csv")
    reader = reader.schema(
        declared if use_declared else _infer_file_schema(reader, path, declared)
    )
    return FileRelation(options, lambda: reader.load(path))


def _infer_file_schema(
    reader: DataFrameReader, path: str, declared: StructType | None
) -> StructType:
    """Infer the schema from the files, falling back to the declared one if the folder is empty."""
    try:
        return reader.load(path).schema
    except AnalysisException as exc:
        if declared is None or exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return declared


def measure_files(table: DataFrame, column: str) -> DataFrame:
    """Compute per-file stats: `file_path`, `modified` time, and `oldest` and `newest` offsets."""
    axis = get_column_axis(table.schema, column)
    offset = valid_offset_or_null(named(column), axis)
    return table.groupBy(
        "_metadata.file_path", _file_modification_time().alias("modified")
    ).agg(
        format_offset(F.min(offset), axis).alias("oldest"),
        format_offset(F.max(offset), axis).alias("newest"),
    )


def _file_modification_time() -> Column:
    """Return the modification time of the row's source file, in epoch microseconds."""
    return unix_micros("_metadata.file_modification_time")


def _floor_covers_position(floor: Position | None, position: Position | None) -> bool:
    """Check whether data from the lower bound `floor` onward covers offsets above `position`."""
    return floor is None or (position is not None and position >= floor)


def _build_file_path_filter(paths: Collection[str]) -> Column:
    """Build a predicate on the source file path. Spark prunes files before planning any tasks."""
    if not paths or len(paths) > MAX_NAMED_FILES:
        return F.lit(bool(paths))
    quoted_paths = ", ".join("'" + path.replace("'", r"\'") + "'" for path in paths)
    return expr(f"_metadata.file_path IN ({quoted_paths})")
