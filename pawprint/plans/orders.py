"""The catalogue's generic operators applied to order tables: global ranks,
NOT IN reconciliation, compound-key uniqueness, newest-day selection and
the fit statistics, on inputs far larger than a catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import keys_not_in
from ..operators.quality import check_unique
from ..operators.ranking import competition_rank
from ..operators.snapshots import latest_snapshot
from ..operators.stats import complete_cases


def rank_parts_by_size(part: DataFrame) -> DataFrame:
    """Competition rank of parts by size, largest first (many ties)."""
    rows = part.select("p_partkey", "p_size")
    return competition_rank(rows, "p_size", "size_rank", descending=True).select("p_partkey", "p_size", "size_rank")


def rank_orders_by_price(orders: DataFrame) -> DataFrame:
    """Competition rank of orders by total price, largest first (mostly distinct)."""
    rows = orders.select("o_orderkey", "o_totalprice")
    return competition_rank(rows, "o_totalprice", "price_rank", descending=True).select(
        "o_orderkey", "o_totalprice", "price_rank"
    )


def orders_without_lines(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Orders whose key is NOT IN the line items' order keys."""
    rows = orders.select("o_orderkey", "o_custkey", "o_totalprice")
    return keys_not_in(rows, lineitem.select("l_orderkey"), "o_orderkey", "l_orderkey")


def lineitem_duplicate_keys(lineitem: DataFrame) -> DataFrame:
    """``(l_orderkey, l_linenumber)`` pairs on more than one line item."""
    return check_unique(lineitem.select("l_orderkey", "l_linenumber"), ["l_orderkey", "l_linenumber"]).select(
        "l_orderkey", "l_linenumber", F.col("n_rows").cast("long")
    )


def latest_events_day(events: DataFrame) -> DataFrame:
    """Events of the newest calendar day of ``ts`` (as stored, no time-zone shift)."""
    dated = events.where(F.col("ts").isNotNull()).withColumn("_day", F.to_date("ts"))
    return latest_snapshot(dated, "_day").drop("_day")


def quantity_price_fit(lineitem: DataFrame) -> DataFrame:
    """Pearson r and least-squares line of extended price on quantity, one pass."""
    pairs = complete_cases(lineitem.select("l_quantity", "l_extendedprice"), ["l_quantity", "l_extendedprice"])
    x, y = "l_quantity", "l_extendedprice"
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("pearson_r"),
        # NULL when either variable is constant, like the correlation.
        F.try_divide(F.covar_pop(x, y), F.var_pop(x) * F.when(F.var_pop(y) > 0, F.lit(1.0))).alias("slope"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    return agg.select(
        F.col("n_pairs").cast("long"),
        "pearson_r",
        "slope",
        (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"),
    )


# Reference statements, for tests (DuckDB dialect).
RANK_PARTS_BY_SIZE_SQL = """SELECT p_partkey, p_size, CAST(rank() OVER (ORDER BY p_size DESC) AS BIGINT) AS size_rank
FROM part WHERE p_size IS NOT NULL"""
RANK_ORDERS_BY_PRICE_SQL = """SELECT o_orderkey, o_totalprice, CAST(rank() OVER (ORDER BY o_totalprice DESC) AS BIGINT) AS price_rank
FROM orders WHERE o_totalprice IS NOT NULL"""
ORDERS_WITHOUT_LINES_SQL = """SELECT o_orderkey, o_custkey, o_totalprice FROM orders
WHERE o_orderkey NOT IN (SELECT l_orderkey FROM lineitem)"""
LINEITEM_DUPLICATE_KEYS_SQL = """SELECT l_orderkey, l_linenumber, CAST(count(*) AS BIGINT) AS n_rows FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1"""
LATEST_EVENTS_DAY_SQL = """SELECT * FROM events
WHERE ts IS NOT NULL AND CAST(ts AS DATE) = (SELECT max(CAST(ts AS DATE)) FROM events)"""
QUANTITY_PRICE_FIT_SQL = """WITH p AS (SELECT l_quantity AS x, l_extendedprice AS y FROM lineitem
  WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL),
m AS (SELECT count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy, avg(x) AS mx, avg(y) AS my FROM p)
SELECT CAST(n AS BIGINT) AS n_pairs,
  CASE WHEN vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS pearson_r,
  CASE WHEN vx > 0 AND vy > 0 THEN cxy / vx END AS slope,
  CASE WHEN vx > 0 AND vy > 0 THEN my - cxy / vx * mx END AS intercept
FROM m"""
