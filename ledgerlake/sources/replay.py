"""Replaying a bounded table as a stream.

One distributed job writes a captured topic or a table into a folder for each slice. Slices
follow an order column -- broker arrival time for a topic, stored order for a table -- and are
cut by ranges of its values. A large slice is several files, so that all cores read it. It is
landed by moving its folder to where a file stream reads, so the stream sees the slice whole,
and landing costs no job of its own. Running the
query once per slice also stops and resumes it from its checkpoint every time, which is how a
continuously running job meets new data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.timecols import duration_micros

#: Column that :func:`with_position` adds; it is not landed.
POSITION = "_position"
#: Fewest rows for which a slice gets one more file, and its reader one more task.
FILE_ROWS = 10_000


class Replay:
    """Land ``source`` in ``landing`` in ``slices`` ordered slices.

    ``order`` is the name of a timestamp column or any column expression. With a
    ``span`` such as ``"6 hours"``, a timestamp column is cut into slices of that
    length, aligned to UTC midnight, however many that gives.
    """

    def __init__(self, source: DataFrame, landing: str, order: str | Column, slices: int = 1,
                 span: str | None = None):
        if slices < 1:
            raise ValueError("slices must be at least 1")
        self.landing = landing
        self._columns = [c for c in source.columns if c != POSITION]
        self.schema = source.select(*self._columns).schema
        order_col = F.col(order) if isinstance(order, str) else order
        is_time = isinstance(order, str) and dict(source.dtypes).get(order) == "timestamp"
        value = F.unix_micros(order_col) if is_time else order_col
        ordered = source.withColumn("_order", value.cast("double"))
        low, high, rows = (v or 0.0 for v in ordered.agg(F.min("_order"), F.max("_order"), F.count(F.lit(1))).first())
        if span:
            self._width = float(duration_micros(span))
            self._low = low // self._width * self._width
            self.slices = int((high - self._low) // self._width) + 1
        else:
            self._low, self.slices = low, slices
            self._width = (high - low) / slices or 1.0
        cores = source.sparkSession.sparkContext.defaultParallelism
        self._file_rows = max(FILE_ROWS, int(rows / self.slices / cores) + 1)
        self._ordered = ordered
        self._staged = False

    def slice_of(self) -> Column:
        # Rows without an order value go with the first slice; the maximum with the last.
        index = F.coalesce(F.floor((F.col("_order") - F.lit(self._low)) / F.lit(self._width)), F.lit(0))
        return F.least(index, F.lit(self.slices - 1)).cast("int")

    def _stage(self) -> None:
        rows = self._ordered.select(*self._columns, self.slice_of().alias("_slice"))
        (rows.hint("rebalance", "_slice").write.partitionBy("_slice").option("maxRecordsPerFile", self._file_rows)
         .parquet(f"{self.landing}-staged"))
        self._staged = True

    def land(self, index: int) -> bool:
        """Land slice ``index`` (0-based); False if no row is in it."""
        if not self._staged:
            self._stage()
        spark = self._ordered.sparkSession
        staged, landed = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in
                          (f"{self.landing}-staged/_slice={index}", f"{self.landing}/slice-{index:06d}"))
        files = staged.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(landed.getParent())
        if not files.exists(staged):
            return False
        if not files.rename(staged, landed):
            raise RuntimeError(f"cannot move {staged} to {landed}")
        return True

    def stream(self, spark: SparkSession) -> DataFrame:
        """The landing folder as a streaming DataFrame."""
        return spark.readStream.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.landing)

    def landed(self, spark: SparkSession) -> DataFrame:
        """Everything landed so far, as a batch DataFrame."""
        return spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.landing)


def with_position(table: DataFrame) -> DataFrame:
    """Adds each row's place in the stored table: its files from the oldest to the
    newest (by path where equally old), the rows of each file as they stand there."""
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    marked = table.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    starts = (marked.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    return marked.join(starts, "_file").select(*table.columns, (F.col("_start") + F.col("_row")).alias(POSITION))


def arrival_order(arrival: str = "record_ts") -> str:
    """Broker arrival time: the timestamp column messages are replayed by."""
    return arrival
