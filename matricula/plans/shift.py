"""Workbooks that look unlike those before them, such as with an emptied column or another date format.

What is compared are the lengths of the cleaned cells. How often each length occurs is counted per
workbook and column; these small counts are all that a later delivery is compared with. How many earlier
cells are no longer than a given length, at the time a workbook came, is a sum over blocks of lengths whose
sizes are powers of two. Each block has one running total over time, so no two workbooks are ever paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matricula.functions.text import clean_text
from matricula.plans import duck as _d
from matricula.session import new_run_dir
from matricula.sinks.store import TableWriter
from matricula.sources.tables import read_table
from matricula.spec import ENROLMENT_CELLS

SUMMARY_COLUMNS = ["src_file", "received_at", "column_name", "length", "n"]

# Per workbook and column, against every row received before: the largest distance between the shares
# of cells up to any length.
_LENGTHS = ", ".join(f"coalesce(length({_d.clean(c)}), 0) AS {c}" for c in ENROLMENT_CELLS)
DELIVERY_SHIFT_SQL = f"""WITH cells AS (
  UNPIVOT (SELECT src_file, src_row, received_at, {_LENGTHS} FROM (SELECT DISTINCT * FROM enrolment_sheet))
  ON {', '.join(ENROLMENT_CELLS)} INTO NAME column_name VALUE length),
books AS (SELECT src_file, min(received_at) AS start FROM enrolment_sheet GROUP BY src_file),
own AS (SELECT src_file, column_name, length, count(*) AS n FROM cells GROUP BY ALL),
earlier AS (
  SELECT b.src_file, c.column_name, c.length, count(*) AS n FROM books b JOIN cells c ON c.received_at < b.start GROUP BY ALL),
sides AS (
  SELECT src_file, column_name, length, sum(o) AS o, sum(e) AS e FROM (
    SELECT src_file, column_name, length, n AS o, 0 AS e FROM own UNION ALL SELECT src_file, column_name, length, 0, n FROM earlier) GROUP BY ALL),
shares AS (
  SELECT *, sum(o) OVER up AS o_up, sum(e) OVER up AS e_up, sum(o) OVER whole AS n_rows, sum(e) OVER whole AS n_earlier FROM sides
  WINDOW up AS (PARTITION BY src_file, column_name ORDER BY length), whole AS (PARTITION BY src_file, column_name)),
found AS (
  SELECT src_file, column_name, CAST(any_value(n_rows) AS BIGINT) AS n_rows, CAST(any_value(n_earlier) AS BIGINT) AS n_earlier,
    max(CASE WHEN n_earlier > 0 THEN abs(o_up / n_rows - e_up / n_earlier) END) AS distance FROM shares GROUP BY ALL)
SELECT *, coalesce(distance > 1.95 * sqrt((n_rows + n_earlier) / (n_rows * n_earlier)), false) AS alarm FROM found"""


def length_counts(sheet: DataFrame) -> DataFrame:
    """How many cells of each length every workbook has per column and arrival; exact copies of rows count
    once, and a missing cell has length 0."""
    content = F.md5(F.to_json(F.struct(*ENROLMENT_CELLS)))
    lengths = F.array(*[F.coalesce(F.char_length(clean_text(c)), F.lit(0)) for c in ENROLMENT_CELLS])
    rows = sheet.select("src_file", "src_row", "received_at", content.alias("content"), lengths.alias("lengths")).distinct()
    cells = rows.select("src_file", "received_at", F.posexplode("lengths").alias("column", "length"))
    counts = cells.groupBy("src_file", "received_at", "column", "length").agg(F.count("*").alias("n"))
    names = F.array(*[F.lit(c) for c in ENROLMENT_CELLS])
    return counts.withColumn("column_name", names[F.col("column")]).select(*SUMMARY_COLUMNS)


def _asked(side: str, level: int, block: Column) -> Column:
    return F.struct(F.lit(side).alias("side"), F.lit(level).alias("level"), block.cast("int").alias("block"))


def _blocks_below(side: str, bound: Column, levels: int) -> list[Column]:
    """The blocks whose lengths together are those from 0 to below ``bound``: one for each bit set."""
    above = [F.shiftright(bound, level) for level in range(levels)]
    return [F.when(a % 2 == 1, _asked(side, level, a - 1)) for level, a in enumerate(above)]


def delivery_shifts(counts: DataFrame, earlier: DataFrame | None = None, threshold: float = 1.95) -> DataFrame:
    """One row per workbook and column of ``counts``: how far it is from all rows received before the
    workbook, and whether chance hardly explains it.

    ``distance`` is the largest difference between the two sides' shares of cells up to any length, NULL for
    the first workbooks. ``earlier`` has the stored counts of former deliveries, none of them in ``counts``.
    """
    known = counts if earlier is None else counts.unionByName(earlier)
    levels = int(known.agg(F.max("length")).first()[0] or 0).bit_length() + 1
    arrived = F.unix_micros("received_at").alias("time")

    # Every cell lies in one block of each level. Only even blocks are ever asked for.
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    cells = known.where("received_at IS NOT NULL").select("column_name", arrived, "length", "n", level)
    block = F.expr("shiftright(length, level)").alias("block")
    cells = cells.select("column_name", "level", block, "time", "n").where("block % 2 = 0")
    cells = cells.unionByName(known.where("received_at IS NOT NULL").select("column_name", F.lit(-1).alias("level"), F.lit(0).alias("block"), arrived, "n"))
    cells = cells.groupBy("column_name", "level", "block", "time").agg(F.sum("n").alias("n"))

    whole = Window.partitionBy("src_file", "column_name")
    own = counts.groupBy("src_file", "column_name", "length").agg(F.sum("n").alias("own"), F.min("received_at").alias("received_at"))
    own = own.withColumns({
        "n_rows": F.sum("own").over(whole), "up_to": F.sum("own").over(whole.orderBy("length")), "received_at": F.min("received_at").over(whole)})
    # Between two lengths of the workbook its share stands still while the other side's grows, so the
    # distance is largest at one of its lengths or just below it.
    asked = F.array_compact(F.array(
        _asked("total", -1, F.lit(0)), *_blocks_below("at", F.col("length") + 1, levels), *_blocks_below("below", F.col("length"), levels)))
    workbook = F.struct("src_file", "length", "own", "up_to", "n_rows").alias("workbook")
    asked = own.select("column_name", arrived, workbook, F.inline(asked))

    before = Window.partitionBy("column_name", "level", "block").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    both = cells.unionByName(asked.withColumn("n", F.lit(0)), allowMissingColumns=True)
    sums = both.withColumn("earlier", F.sum("n").over(before)).where("workbook IS NOT NULL")
    sides = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col("earlier"))), F.lit(0)).alias(side) for side in ("total", "at", "below")]
    points = sums.groupBy("column_name", "workbook").agg(*sides).select("column_name", "workbook.*", "total", "at", "below")

    def gap(own_cells: Column, earlier_cells: Column) -> Column:
        return F.abs(own_cells / F.col("n_rows") - earlier_cells / F.col("total"))

    furthest = F.greatest(gap(F.col("up_to"), F.col("at")), gap(F.col("up_to") - F.col("own"), F.col("below")))
    found = points.groupBy("src_file", "column_name").agg(
        F.max("n_rows").alias("n_rows"), F.max("total").alias("n_earlier"), F.max(F.when(F.col("total") > 0, furthest)).alias("distance"))
    rows, others = F.col("n_rows").cast("double"), F.col("n_earlier").cast("double")
    by_chance = F.when(others > 0, F.sqrt((rows + others) / F.nullif(rows * others, F.lit(0.0))))
    return found.withColumn("alarm", F.coalesce(F.col("distance") > threshold * by_chance, F.lit(False)))


def delivery_shift(spark: SparkSession, folder: str, threshold: float = 1.95) -> DataFrame:
    """Compare each enrolment workbook, column by column, with all received before it. The counts that the
    next delivery is compared with are written to a new run folder."""
    write = TableWriter(spark, new_run_dir(spark, "delivery-shift"))
    return delivery_shifts(write("length_counts", length_counts(read_table(spark, folder, "enrolment_sheet"))), threshold=threshold)
