"""General dataflow jobs over the shared tables: ``fn(spark, data_dir)``.

Joins, aggregates, set operations, sorts, samples and text scans. Each is the
plain DataFrame form; Catalyst chooses the physical join and pushes filters and
column selections into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.functions.strings import first_word, split_head
from eventyard.functions.urls import url_host
from eventyard.operators import relational as rel
from eventyard.session import load_table, prepare, spread

SEARCH_TERM = "data"
VALUE_BOUND = 5
SAMPLE_SEED = 42
SAMPLE_ROWS = 1000
# A side joined by broadcast must have at most this many rows (checked).
MAX_BROADCAST_ROWS = 1_000_000


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return load_table(spark, data_dir, name)


def _doc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spread(_t(spark, data_dir, "documents").select("doc_id", "text"))
    return rel.text_lines(docs)


# ------------------------------------------------------------ projections

def first_word_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir, "access_lines")
    return lines.select(first_word("line").alias("key"), F.col("line").alias("value"))


def double_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "events").select("event_id", (F.col("value") * 2).alias("value2"))


def lines_containing(spark: SparkSession, data_dir: str, term: str = SEARCH_TERM) -> DataFrame:
    return _doc_lines(spark, data_dir).where(F.col("line").contains(term))


def values_above(spark: SparkSession, data_dir: str, bound: float = VALUE_BOUND) -> DataFrame:
    return _t(spark, data_dir, "events").where(F.col("value") > bound).select("event_id", "value")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.tokenize(_doc_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.word_count(tokenize_lines(spark, data_dir))


def blank_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and blank lines; blank lines are observed during the tokenizing
    pass itself, not counted by a second scan."""
    tokens, obs = rel.tokenize_with_blank_metric(_doc_lines(spark, data_dir))
    words = tokens.agg(F.count(F.lit(1)).alias("words")).collect()[0]["words"]
    blank = obs.get["blank_lines"]
    return spark.createDataFrame([(words, blank)], "words bigint, blank_lines bigint")


def repeat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _t(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber")
    return rel.repeat_values(pairs, "l_linenumber")


def bernoulli_sample(spark: SparkSession, data_dir: str, p: float = 0.5,
                     seed: int = SAMPLE_SEED) -> DataFrame:
    return rel.bernoulli_sample(_t(spark, data_dir, "event_lines"), p, seed)


def sample_n_rows(spark: SparkSession, data_dir: str, n: int = SAMPLE_ROWS,
                  seed: int = SAMPLE_SEED) -> DataFrame:
    return rel.sample_n(_t(spark, data_dir, "access_lines"), n, seed)


def url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "pages").select("page_id", url_host("url").alias("host"))


# ------------------------------------------------------------ joins

def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _t(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    customer = _t(spark, data_dir, "customer").select("c_custkey", "c_name")
    joined = orders.join(customer, orders.o_custkey == customer.c_custkey, "inner")
    return joined.select("o_orderkey", "o_custkey", "c_name")


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with each of its orders, or once with no order; a
    customer with a huge share of the orders still spreads over tasks."""
    customer = _t(spark, data_dir, "customer").select("c_custkey")
    orders = _t(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    return rel.outer_join(customer, orders, "c_custkey", "o_custkey").select("c_custkey", "o_orderkey")


def right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items right-joined with orders: every order with each of its items,
    or once with none; a skew-splittable form of the outer join."""
    items = _t(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber")
    orders = _t(spark, data_dir, "orders").select("o_orderkey")
    return rel.outer_join(orders, items, "o_orderkey", "l_orderkey").select("o_orderkey", "l_linenumber")


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    customer = _t(spark, data_dir, "customer").select("c_custkey")
    # Each key once, so a customer with a large share of the orders is one row.
    orders = _t(spark, data_dir, "orders").select("o_custkey").distinct()
    return customer.join(orders, customer.c_custkey == orders.o_custkey, "left_anti")


def cogroup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    customer = _t(spark, data_dir, "customer").select("c_custkey", "c_name")
    orders = _t(spark, data_dir, "orders").select("o_custkey", "o_orderkey")
    return rel.cogroup(customer, orders, "c_custkey", "o_custkey", "c_name", "o_orderkey",
                       key="custkey", left="names", right="orders")


def cross_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nation with every region. The region side is broadcast after its
    size is checked; a large one would make this a shuffled product."""
    nation = _t(spark, data_dir, "nation").select("n_nationkey")
    region = _t(spark, data_dir, "region").select("r_regionkey")
    if region.count() <= MAX_BROADCAST_ROWS:
        region = F.broadcast(region)
    return nation.crossJoin(region)


# ------------------------------------------------------------ aggregates

def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "events").groupBy("user_id").agg(F.sum("value").alias("total"))


def product_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    items = _t(spark, data_dir, "lineitem")
    return items.groupBy("l_orderkey").agg(F.product(F.col("l_quantity").cast("double")).alias("product"))


def combine_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    items = _t(spark, data_dir, "lineitem")
    agg = items.groupBy("l_orderkey").agg(
        F.sum(F.col("l_linenumber").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("cnt"))
    return agg.withColumn("avg", F.col("total") / F.col("cnt"))


def group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _t(spark, data_dir, "orders")
    return orders.groupBy("o_custkey").agg(F.array_sort(F.collect_list("o_orderkey")).alias("orderkeys"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "app_messages").agg(F.count(F.lit(1)).alias("cnt"))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "events").groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt"))


def count_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _t(spark, data_dir, "activity_lines")
    return rows.groupBy("day", "line_no", "line").agg(F.count(F.lit(1)).alias("cnt"))


def total_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    items = _t(spark, data_dir, "lineitem")
    return items.agg(F.coalesce(F.sum(F.col("l_quantity").cast("double")), F.lit(0.0)).alias("total"))


def mean_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "events").agg(F.avg("value").alias("mean"))


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.numeric_stats(_t(spark, data_dir, "lineitem"), "l_extendedprice")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "attr_lines").select("line").distinct()


def one_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _t(spark, data_dir, "orders")
    return rel.latest_value(orders, ["o_custkey"], ["o_orderdate", "o_orderkey"], "o_totalprice")


# ------------------------------------------------------------ sorts and limits

def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _t(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    return orders.orderBy(F.desc("o_orderkey"))


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    items = _t(spark, data_dir, "lineitem").where(F.col("l_extendedprice").isNotNull())
    return items.select("l_orderkey", "l_linenumber", "l_extendedprice").orderBy(
        F.desc("l_extendedprice"), "l_orderkey", "l_linenumber").limit(k)


def take_ordered(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    events = _t(spark, data_dir, "events").where(F.col("value").isNotNull())
    return events.select("event_id", "value").orderBy(F.desc("value"), "event_id").limit(k)


def take_first(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    lines = _t(spark, data_dir, "access_lines")
    return lines.orderBy("arrived_at", "file_name", "line").limit(n)


# ------------------------------------------------------------ set operations

def _device_ids(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    dvid, _rest = split_head(F.col("line"), "\x01")
    return _t(spark, data_dir, table).select(dvid.alias("dvid")).where(F.col("dvid").isNotNull())


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _device_ids(spark, data_dir, "address_lines").select(F.lit("address").alias("source"), "dvid")
    b = _device_ids(spark, data_dir, "activity_lines").select(F.lit("activity").alias("source"), "dvid")
    return a.unionByName(b)


def intersect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _device_ids(spark, data_dir, "address_lines").distinct().intersect(
        _device_ids(spark, data_dir, "activity_lines").distinct())


def subtract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.subtract_keep_duplicates(_device_ids(spark, data_dir, "activity_lines"),
                                        _device_ids(spark, data_dir, "address_lines"))


# DuckDB check SQL.
INNER_JOIN_SQL = """SELECT o_orderkey, o_custkey, c_name FROM orders JOIN customer ON o_custkey = c_custkey"""
LEFT_JOIN_SQL = """SELECT c_custkey, o_orderkey FROM customer LEFT JOIN orders ON c_custkey = o_custkey"""
RIGHT_JOIN_SQL = """SELECT o_orderkey, l_linenumber FROM lineitem RIGHT JOIN orders ON l_orderkey = o_orderkey"""
ANTI_JOIN_SQL = """SELECT c_custkey FROM customer WHERE NOT EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey)"""
CROSS_JOIN_SQL = """SELECT n_nationkey, r_regionkey FROM nation CROSS JOIN region"""
SUM_BY_KEY_SQL = """SELECT user_id, sum(value) AS total FROM events GROUP BY user_id"""
COUNT_BY_KEY_SQL = """SELECT user_id, count(*)::BIGINT AS cnt FROM events GROUP BY user_id"""
COUNT_ROWS_SQL = """SELECT count(*)::BIGINT AS cnt FROM app_messages"""
COUNT_BY_VALUE_SQL = """SELECT day, line_no, line, count(*)::BIGINT AS cnt FROM activity_lines GROUP BY ALL"""
TOTAL_FOLD_SQL = """SELECT coalesce(sum(l_quantity::DOUBLE), 0.0)::DOUBLE AS total FROM lineitem"""
MEAN_VALUE_SQL = """SELECT avg(value) AS mean FROM events"""
NUMERIC_STATS_SQL = """SELECT count(l_extendedprice)::BIGINT AS cnt, avg(l_extendedprice) AS mean,
  stddev_pop(l_extendedprice) AS stdev, max(l_extendedprice) AS max FROM lineitem"""
DISTINCT_ROWS_SQL = """SELECT DISTINCT line FROM attr_lines"""
DOUBLE_VALUES_SQL = """SELECT event_id, value * 2 AS value2 FROM events"""
VALUES_ABOVE_SQL = """SELECT event_id, value FROM events WHERE value > 5"""
COMBINE_BY_KEY_SQL = """SELECT l_orderkey, sum(l_linenumber)::BIGINT AS total, count(*)::BIGINT AS cnt,
  sum(l_linenumber)::DOUBLE / count(*) AS avg FROM lineitem GROUP BY l_orderkey"""
PRODUCT_BY_KEY_SQL = """SELECT l_orderkey, product(l_quantity::DOUBLE) AS product FROM lineitem GROUP BY l_orderkey"""
ONE_VALUE_PER_KEY_SQL = """SELECT o_custkey,
  first(o_totalprice ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC) AS o_totalprice
  FROM orders GROUP BY o_custkey"""
TOP_K_SQL = """SELECT l_orderkey, l_linenumber, l_extendedprice FROM lineitem WHERE l_extendedprice IS NOT NULL
  ORDER BY l_extendedprice DESC, l_orderkey, l_linenumber LIMIT 10"""
TAKE_ORDERED_SQL = """SELECT event_id, value FROM events WHERE value IS NOT NULL ORDER BY value DESC, event_id LIMIT 3"""
SORT_BY_KEY_SQL = """SELECT o_orderkey, o_custkey, o_totalprice FROM orders ORDER BY o_orderkey DESC"""
FIRST_WORD_KEYS_SQL = """SELECT split_part(line, ' ', 1) AS key, line AS value FROM access_lines"""
_DVID = "CASE WHEN strpos(line, chr(1)) > 0 THEN split_part(line, chr(1), 1) END"
UNION_ALL_SQL = f"""SELECT 'address' AS source, {_DVID} AS dvid FROM address_lines WHERE strpos(line, chr(1)) > 0
  UNION ALL SELECT 'activity', {_DVID} FROM activity_lines WHERE strpos(line, chr(1)) > 0"""
INTERSECT_ROWS_SQL = f"""SELECT {_DVID} AS dvid FROM address_lines WHERE strpos(line, chr(1)) > 0
  INTERSECT SELECT {_DVID} FROM activity_lines WHERE strpos(line, chr(1)) > 0"""
SUBTRACT_ROWS_SQL = f"""SELECT {_DVID} AS dvid FROM activity_lines WHERE strpos(line, chr(1)) > 0
  AND {_DVID} NOT IN (SELECT {_DVID} FROM address_lines WHERE strpos(line, chr(1)) > 0)"""

_DOC_LINES = "SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL"
_TOKENS = rf"""WITH d AS ({_DOC_LINES}),
t AS (SELECT doc_id, CASE WHEN line = '' THEN ['']
                          WHEN regexp_replace(line, ' +\z', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(line, ' +\z', ''), ' ') END AS w FROM d)"""
LINES_CONTAINING_SQL = f"SELECT doc_id, line FROM ({_DOC_LINES}) WHERE contains(line, 'data')"
TOKENIZE_LINES_SQL = f"{_TOKENS} SELECT doc_id, unnest(w) AS word FROM t"
WORD_COUNT_SQL = f"{_TOKENS} SELECT word, count(*)::BIGINT AS cnt FROM (SELECT unnest(w) AS word FROM t) GROUP BY word"
BLANK_LINE_METRICS_SQL = f"""{_TOKENS}, d2 AS ({_DOC_LINES})
SELECT (SELECT coalesce(sum(len(w)), 0) FROM t)::BIGINT AS words,
       (SELECT count(*) FROM d2 WHERE line = '')::BIGINT AS blank_lines"""
REPEAT_VALUES_SQL = """SELECT l_orderkey, l_linenumber FROM lineitem, range(l_linenumber) WHERE l_linenumber > 0"""
GROUP_VALUES_SQL = """SELECT o_custkey, list_sort(list(o_orderkey)) AS orderkeys FROM orders GROUP BY o_custkey"""
COGROUP_KEYS_SQL = """
WITH a AS (SELECT c_custkey AS k, list_sort(list(c_name) FILTER (WHERE c_name IS NOT NULL)) AS names
           FROM customer WHERE c_custkey IS NOT NULL GROUP BY 1),
b AS (SELECT o_custkey AS k, list_sort(list(o_orderkey) FILTER (WHERE o_orderkey IS NOT NULL)) AS orders
      FROM orders WHERE o_custkey IS NOT NULL GROUP BY 1)
SELECT coalesce(a.k, b.k) AS custkey, coalesce(names, []::VARCHAR[]) AS names, coalesce(orders, []::BIGINT[]) AS orders
FROM a FULL JOIN b ON a.k = b.k
"""
TAKE_FIRST_SQL = """SELECT arrived_at, file_name, line FROM access_lines ORDER BY arrived_at, file_name, line LIMIT 20"""
