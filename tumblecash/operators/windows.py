"""Per-account tumbling-window operators: totals, last name, order-exact sums.

Every operator takes a DataFrame of withdrawals (``accountNumber``,
``amountToWithDraw``, ``name`` and a time column) and an ordering that says
which row arrived last.  Windows are epoch-aligned and half-open; rows with
a null time are left out, and a window appears only if it holds a row.

Totals use Spark's ``sum`` with map-side partial aggregation, so a busy
account never funnels its raw rows into one task.  Where the exact order of
floating-point addition matters, a running window frame adds the amounts
one by one in arrival order; that work is partitioned by (window, account),
whose size the window length bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumblecash.functions.timewin import window_end, window_start

KEY = "accountNumber"
AMOUNT = "amountToWithDraw"

SUMMARY_COLUMNS = ("window_start", "window_end", KEY, "name", AMOUNT, "atmLocation")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def windowed(rows: DataFrame, seconds: int, time_col: str) -> DataFrame:
    """Rows with a time, tagged with the start of their window."""
    return rows.where(F.col(time_col).isNotNull()).withColumn(
        "window_start", window_start(time_col, seconds)
    )


def summarize_windows(
    rows: DataFrame,
    seconds: int,
    time_col: str,
    order: Column | str,
) -> DataFrame:
    """One row per account and non-empty window.

    Columns: window_start, window_end, accountNumber, name (of the row
    greatest in ``order``, even when null), amountToWithDraw (sum; NaN if
    any amount is NaN), atmLocation (always null), row_count, and
    last_order (the greatest ``order``).
    """
    order = _col(order)
    return (
        windowed(rows, seconds, time_col)
        .groupBy("window_start", KEY)
        .agg(
            F.sum(AMOUNT).alias(AMOUNT),
            F.max_by("name", order).alias("name"),
            F.count(F.lit(1)).alias("row_count"),
            F.max(order).alias("last_order"),
        )
        .select(
            "window_start",
            window_end("window_start", seconds).alias("window_end"),
            KEY,
            "name",
            AMOUNT,
            F.lit(None).cast("string").alias("atmLocation"),
            "row_count",
            "last_order",
        )
    )


def summary_columns(summaries: DataFrame) -> DataFrame:
    """The six columns of a published window summary."""
    return summaries.select(*SUMMARY_COLUMNS)


def ordered_window_totals(rows: DataFrame, seconds: int, time_col: str, order: Sequence[str]) -> DataFrame:
    """Window totals added strictly in arrival order, bit for bit.

    Starting from 0.0, each amount is added in increasing ``order`` with
    rounding after every addition, as a sequential loop would.  Spark
    evaluates a running ``ROWS UNBOUNDED PRECEDING`` frame exactly that way;
    the last row of each window carries the total.  Columns: window_start,
    window_end, accountNumber, amountToWithDraw, row_count.
    """
    spec = Window.partitionBy("window_start", KEY).orderBy(*order)
    running = spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        windowed(rows, seconds, time_col)
        .select(
            "window_start",
            KEY,
            F.sum(AMOUNT).over(running).alias(AMOUNT),
            F.row_number().over(spec).alias("_pos"),
            F.count(F.lit(1)).over(whole).alias("row_count"),
        )
        .where(F.col("_pos") == F.col("row_count"))
        .select(
            "window_start",
            window_end("window_start", seconds).alias("window_end"),
            KEY,
            AMOUNT,
            "row_count",
        )
    )


def records_in_order(rows: DataFrame, seconds: int, time_col: str, fields: Sequence[str]) -> DataFrame:
    """Every row of each account and window, as an array sorted by its first field.

    The array holds one struct per row with ``fields`` in that order; the
    first field (the arrival sequence) is unique, so the sort is total.
    Partial lists are built map-side and merged per group.
    """
    return (
        windowed(rows, seconds, time_col)
        .groupBy("window_start", KEY)
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("records"))
        .select("window_start", KEY, "records")
    )


def split_running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: str) -> DataFrame:
    """Running total and count of ``amountToWithDraw`` per ``keys`` in ``order``, split by block.

    ``block`` names a bigint column that never decreases along ``order``
    within a key (a range of sequence numbers or of time).  A window frame
    over a whole key would put a hot key's rows in one task; instead:

    1. running sum and count within (keys, block), in order;
    2. sum and count per (keys, block), with map-side partial sums;
    3. per key, the sums of all earlier blocks (a running frame over the
       small per-block table);
    4. each row's running values plus its block's offset, joined on
       (keys, block).

    Amounts are added in order within a block and block totals in block
    order, so results differ from a strictly sequential loop only by
    rounding.  Adds ``running_total`` and ``running_count`` to ``rows``.
    """
    keys = list(keys)
    in_block = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = rows.withColumns(
        {"_sum": F.sum(AMOUNT).over(in_block), "_count": F.count(F.lit(1)).over(in_block)}
    )
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*keys, block)
        .agg(F.sum(AMOUNT).alias("_bsum"), F.count(F.lit(1)).alias("_bcount"))
        .select(
            *keys,
            block,
            F.coalesce(F.sum("_bsum").over(earlier), F.lit(0.0)).alias("_osum"),
            F.coalesce(F.sum("_bcount").over(earlier), F.lit(0)).alias("_ocount"),
        )
    )
    return (
        within.join(offsets, [*keys, block])
        .withColumns(
            {
                "running_total": F.col("_osum") + F.col("_sum"),
                "running_count": (F.col("_ocount") + F.col("_count")).cast("bigint"),
            }
        )
        .drop("_sum", "_count", "_osum", "_ocount")
    )


def sequence_block(col: str, size: int) -> Column:
    """Block number of a non-negative sequence column: ``size`` consecutive values per block."""
    return F.expr(f"(`{col}` - pmod(`{col}`, {int(size)})) div {int(size)}")


def time_block(col: str, seconds: int) -> Column:
    """Block number of a timestamp: consecutive ranges of ``seconds``."""
    width = int(seconds) * 1_000_000
    return F.expr(f"(unix_micros(`{col}`) - pmod(unix_micros(`{col}`), {width})) div {width}")


# Windows up to this length are summed with one frame per (window, account):
# the window length itself bounds how many rows one account puts in a group.
SPLIT_ABOVE_SECONDS = 60


def window_running_sum(
    rows: DataFrame,
    seconds: int,
    time_col: str,
    order: Sequence[str],
    keep: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Each row with the total of its account's window up to and including it.

    For windows up to a minute the sum runs over one ``ROWS UNBOUNDED
    PRECEDING`` frame per (window, account), ordered by ``order``, so
    amounts are added in arrival order exactly as a per-window loop would
    log them.  Longer windows let a busy account gather many rows in one
    group, so they are split by ``block`` (a column expression that never
    decreases along ``order``) with ``split_running_totals``.  ``keep``
    names the row columns to carry along.
    """
    tagged = windowed(rows, seconds, time_col)
    if seconds <= SPLIT_ABOVE_SECONDS or block is None:
        spec = (
            Window.partitionBy("window_start", KEY)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return tagged.select(*keep, "window_start", F.sum(AMOUNT).over(spec).alias("running_total"))
    split = split_running_totals(
        tagged.select(*set(keep) | set(order) | {"window_start", KEY, AMOUNT}).withColumn("_block", block),
        ["window_start", KEY],
        order,
        "_block",
    )
    return split.select(*keep, "window_start", "running_total")


def account_running_total(rows: DataFrame, seq_col: str = "seq", block: int = 1 << 20) -> DataFrame:
    """Each row with its account's cumulative total and count up to its ``seq``.

    The account's history is split into blocks of ``block`` consecutive seq
    values (a block never holds more than ``block`` rows, whichever accounts
    they belong to), so the busiest account is spread over many tasks.
    Columns: seq, accountNumber, running_total, running_count.
    """
    tagged = rows.select(seq_col, KEY, AMOUNT).withColumn("_block", sequence_block(seq_col, block))
    return split_running_totals(tagged, [KEY], [seq_col], "_block").select(
        seq_col, KEY, "running_total", "running_count"
    )


def multi_size_summaries(rows: DataFrame, sizes: Sequence[int], time_col: str, order: str) -> DataFrame:
    """Summaries for several window sizes in one aggregation.

    Each row is tagged with one window per size (a generator, no shuffle),
    then one grouped aggregate with map-side partial sums covers every size
    in a single exchange.  Columns: window_seconds, window_start,
    window_end, accountNumber, name, amountToWithDraw, row_count.
    """
    tags = F.array(
        *[F.struct(F.lit(int(s)).alias("s"), window_start(time_col, int(s)).alias("w")) for s in sizes]
    )
    return (
        rows.where(F.col(time_col).isNotNull())
        .select(KEY, AMOUNT, "name", order, F.explode(tags).alias("_t"))
        .select(KEY, AMOUNT, "name", order, F.col("_t.s").alias("window_seconds"), F.col("_t.w").alias("window_start"))
        .groupBy("window_seconds", "window_start", KEY)
        .agg(
            F.max_by("name", order).alias("name"),
            F.sum(AMOUNT).alias(AMOUNT),
            F.count(F.lit(1)).alias("row_count"),
        )
        .select(
            "window_seconds",
            "window_start",
            window_end("window_start", F.col("window_seconds")).alias("window_end"),
            KEY,
            "name",
            AMOUNT,
            "row_count",
        )
    )
