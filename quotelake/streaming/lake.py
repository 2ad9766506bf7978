"""The lake sink: every micro-batch written once per format into batch folders.

Default layout (partition-pruning friendly, replay-safe)::

    <root>/<format>/ingest_date=yyyy-MM-dd/ingest_hour=HH/batch=<yyyy-MM-ddTHH-mm-ss>_<batch_id>/

The batch time is ``current_timestamp()`` of the streaming plan, which Spark
fixes per micro-batch and repeats on replay, and each batch overwrites only
its own folder; a batch that failed half-way is rewritten in full on restart,
without duplicates.  The plain layout ``<root>/<format>/yyyy/MM/dd/HH/batch_<time>/``
is kept as an option and appends (at-least-once).

Each batch is persisted once and written per format; one failing format does
not stop the others.  Every attempt is recorded as a status row under
``<root>/_status``; after trying all formats the batch fails if any failed,
unless ``continue_on_error`` is set.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.codec import typed_bar_columns
from quotelake.schemas import BAR_MESSAGE_SCHEMA
from quotelake.sources.folders import names_in

CLOCK_COLUMN = "_batch_clock"
DEFAULT_FORMATS = ("json", "parquet")

STATUS_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()), T.StructField("batch_id", T.LongType()),
    T.StructField("format", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()), T.StructField("written_at", T.TimestampType()),
])


class LakeWriteError(RuntimeError):
    """A batch could not be written in every format."""


def batch_folder(root: str, fmt: str, stamp: str, batch_id: int, layout: str = "partitioned") -> str:
    """Folder of one batch in one format; ``stamp`` is the UTC batch time as ``yyyy-MM-ddTHH-mm-ss``."""
    day, hour = stamp[:10], stamp[11:13]
    if layout == "plain":
        return f"{root}/{fmt}/{day.replace('-', '/')}/{hour}/batch_{stamp}"
    return f"{root}/{fmt}/ingest_date={day}/ingest_hour={hour}/batch={stamp}_{batch_id}"


@dataclass
class LakeSink:
    """``foreachBatch`` callable landing each micro-batch in every format.

    ``format_options`` maps a format to writer options (for example XML needs
    ``rowTag``); any format Spark can write is accepted.  ``statuses`` keeps
    this run's write attempts in memory (off for continuous streams, whose
    attempts are only in the status table).
    """

    root: str
    formats: tuple = DEFAULT_FORMATS
    layout: str = "partitioned"
    format_options: dict = field(default_factory=dict)
    continue_on_error: bool = False
    run: str = "run"
    keep_statuses: bool = True
    statuses: list = field(default_factory=list)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(batch, batch_id)
        finally:
            batch.unpersist()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        has_clock = CLOCK_COLUMN in batch.columns
        clock = F.max(CLOCK_COLUMN) if has_clock else F.current_timestamp()
        stamp = F.date_format(clock, "yyyy-MM-dd'T'HH-mm-ss")
        stats = batch.agg(F.count(F.lit(1)).alias("n"), stamp.alias("t")).first()
        if stats["n"] == 0:
            return
        data = batch.drop(CLOCK_COLUMN) if has_clock else batch
        spark = batch.sparkSession
        rows, failed = [], []
        for fmt in self.formats:
            path = batch_folder(self.root, fmt, stats["t"], batch_id, self.layout)
            mode = "append" if self.layout == "plain" else "overwrite"
            try:
                data.write.mode(mode).options(**self.format_options.get(fmt, {})).format(fmt).save(path)
                rows.append((self.run, batch_id, fmt, path, stats["n"], True, None))
            except Exception as exc:
                failed.append(fmt)
                rows.append((self.run, batch_id, fmt, path, 0, False, f"{type(exc).__name__}: {exc}"))
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        status = [r + (now,) for r in rows]
        if self.keep_statuses:
            self.statuses.extend(status)
        spark.createDataFrame(status, STATUS_SCHEMA).write.mode("append").parquet(f"{self.root}/_status")
        if failed and not self.continue_on_error:
            raise LakeWriteError(f"batch {batch_id}: failed formats {failed}")


def read_status(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded write attempt of the lake."""
    return spark.read.schema(STATUS_SCHEMA).parquet(f"{root}/_status")


def read_lake(spark: SparkSession, root: str, fmt: str, schema: T.StructType = BAR_MESSAGE_SCHEMA) -> DataFrame:
    """Every landed row of one format, from either layout, files at any depth.

    Folder names add no columns; the schema is given, so a plain-layout
    root never reads as empty.  A lake nothing has landed in yet reads as
    an empty table.
    """
    try:
        return (spark.read.schema(schema).option("recursiveFileLookup", "true")
                .format(fmt).load(f"{root}/{fmt}"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def read_lake_formats(spark: SparkSession, root: str, formats=DEFAULT_FORMATS,
                      schema: T.StructType = BAR_MESSAGE_SCHEMA) -> DataFrame:
    """Rows of every format with a leading ``format`` column."""
    parts = [read_lake(spark, root, f, schema).select(F.lit(f).alias("format"), *schema.fieldNames())
             for f in formats]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LEGACY_TABLES = "bars", "set_aside"


def take_over(spark: SparkSession, old_root: str, root: str, formats=DEFAULT_FORMATS) -> tuple[DataFrame, DataFrame]:
    """Make one typed bar table from a lake whose restarts landed records again and whose formats differ.

    Returns the bars and the rows set aside, which have no symbol or no bar time. A bar that
    any format holds counts, and rows alike in all typed values count once. Rows set aside
    keep the landed strings in ``landed``. The old lake is only read, once per format. Both tables are
    written in one pass, as the folders ``table=bars`` and ``table=set_aside`` of ``root``,
    which must be new, by the day of the ingest time.
    """
    landed = read_lake_formats(spark, old_root, formats)
    usable = F.coalesce((F.col("symbol") != "") & F.col("bar_ts").isNotNull(), F.lit(False))
    typed = (landed.select(*typed_bar_columns(), F.struct(*BAR_MESSAGE_SCHEMA.fieldNames()).alias("landed"))
             .withColumn("table", F.when(usable, LEGACY_TABLES[0]).otherwise(LEGACY_TABLES[1]))
             .withColumn("landed", F.when(~usable, F.col("landed"))).distinct())
    (typed.withColumn("ingest_date", F.to_date("ingest_ts")).hint("rebalance", "table", "ingest_date")
     .write.partitionBy("table", "ingest_date").parquet(root))
    rows = spark.read.schema(typed.schema).parquet(root)
    bars, aside = (rows.where(F.col("table") == name).drop("table", "ingest_date") for name in LEGACY_TABLES)
    return bars.drop("landed"), aside


def write_by_date(rows: DataFrame, root: str, date: Column, order: list[str]) -> None:
    """Write rows as Parquet under ``ingest_date=`` folders, sorted so that readers can skip row groups."""
    (rows.withColumn("ingest_date", date).hint("rebalance", "ingest_date").sortWithinPartitions("ingest_date", *order)
     .write.partitionBy("ingest_date").parquet(root))


def read_since(spark: SparkSession, root: str, first_day: str, schema: T.StructType | str) -> DataFrame:
    """Rows ingested on ``first_day`` (``yyyy-MM-dd``, UTC) or later; folders of earlier days stay closed.

    ``root`` has ``ingest_date=`` folders or the plain ``yyyy/MM/dd`` layout, where the days
    are picked by folder name.
    """
    if any(name.startswith("ingest_date=") for name in names_in(spark, root)):
        return spark.read.schema(schema).parquet(root).where(F.col("ingest_date") >= F.lit(first_day).cast("date")).drop("ingest_date")
    days = [f"{year}/{month}/{day}" for year in names_in(spark, root) if year.isdigit() and year >= first_day[:4]
            for month in names_in(spark, f"{root}/{year}") for day in names_in(spark, f"{root}/{year}/{month}")]
    chosen = [f"{root}/{day}" for day in days if day.replace("/", "-") >= first_day]
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    return reader.parquet(*chosen) if chosen else spark.createDataFrame([], schema)
