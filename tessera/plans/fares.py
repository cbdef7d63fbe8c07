"""Jobs over captured fare search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import offers as of
from tessera.session import scratch_path, written
from tessera.sources import read_table


def _parsed(spark, data_dir):
    return of.parse_page(read_table(spark, data_dir, "fare_pages"))


def fare_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text lines of each page's result block."""
    return _parsed(spark, data_dir).select("page_id", "lines")


def fare_offer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline and raw price text of each page."""
    return _parsed(spark, data_dir).select("page_id", "search_id", "vendor", "airline",
                                           "price_text")


def fare_price_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number price of each page, NULL when the text is not a price."""
    return _parsed(spark, data_dir).select("page_id", "price")


def fare_search_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vendor's search address for every captured search."""
    return of.search_urls(read_table(spark, data_dir, "fare_pages"))


def fare_comparison(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cheapest offer per search, with a flag for searches where all
    vendors ask the same price. The table is written under ``out``, by default
    a new scratch folder, and kept pages without a parsable price are set aside
    in ``out/unpriced``."""
    out = out or scratch_path(spark, "fare_comparison")
    parsed = _parsed(spark, data_dir)
    latest = parsed.withColumn("_rank", F.row_number().over(_latest_first()))
    (latest.where((F.col("_rank") == 1) & F.col("price").isNull())
     .select("page_id", "search_id", "vendor", "price_text")
     .write.parquet(f"{out}/unpriced"))
    return written(of.cheapest(of.latest_offers(parsed)), f"{out}/comparison")


def _latest_first():
    return Window.partitionBy("search_id", "vendor").orderBy(
        F.col("captured_at").desc(), F.col("page_id").desc())


def fare_vendor_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and vendor: searches that vendor won, and its average and
    lowest winning price; where each vendor is cheapest."""
    best = of.cheapest(of.latest_offers(_parsed(spark, data_dir))).where(
        F.col("vendor").isNotNull())
    return best.groupBy("origin", "destination", "vendor").agg(
        F.count(F.lit(1)).alias("wins"), F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"))


def fare_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's latest price and airline side by side per search."""
    return of.price_matrix(of.latest_offers(_parsed(spark, data_dir)))


_LINES = """
  CASE WHEN instr(html, tag) > 0 THEN list_filter(list_transform(
    string_split_regex(regexp_replace(split_part(substr(html, instr(html, tag)), '</div>', 1),
                                      '<[^>]*>', '', 'g'), '\\r\\n|\\r|\\n'),
    lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') END
"""

_PAGES = f"""
WITH t AS (
  SELECT *, CASE vendor WHEN 'aerocart' THEN '<div class="fl-card">'
                        WHEN 'jetbasket' THEN '<div class="result-row" data-rank="1">'
                        WHEN 'flyquote' THEN '<div id="ResultDiv_0">' END AS tag,
            CASE vendor WHEN 'aerocart' THEN 2 WHEN 'jetbasket' THEN 2 WHEN 'flyquote' THEN 3 END AS k
  FROM fare_pages),
l AS (SELECT *, {_LINES} AS lines FROM t),
f AS (SELECT *, lines[1] AS airline,
             CASE WHEN len(lines) >= k THEN lines[len(lines) - k + 1] END AS price_text FROM l),
p AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(price_text, '[₹ ,]', '', 'g'), '[0-9]+')
                     THEN TRY_CAST(regexp_replace(price_text, '[₹ ,]', '', 'g') AS BIGINT) END AS price
      FROM f)
"""

FARE_BLOCKS_SQL = _PAGES + "SELECT page_id, lines FROM p"
FARE_OFFER_FIELDS_SQL = _PAGES + "SELECT page_id, search_id, vendor, airline, price_text FROM p"
FARE_PRICE_CLEAN_SQL = _PAGES + "SELECT page_id, price FROM p"

_URL = """
  CASE v WHEN 'aerocart' THEN 'https://aerocart.example/flights/search/' || replace(origin, ' ', '%20')
              || '/' || replace(destination, ' ', '%20') || '/1/0/0/E/' || strftime(travel_date, '%Y-%m-%d')
         WHEN 'jetbasket' THEN 'https://jetbasket.example/travel/flights/search?trips=' || substr(origin, 1, 3)
              || '-' || substr(destination, 1, 3) || '-' || strftime(travel_date, '%d%m%Y')
              || '&travellers=1-0-0&class=e'
         WHEN 'flyquote' THEN 'https://flyquote.example/FlightList/Index?srch=' || replace(origin, ' ', '%20')
              || '|' || replace(destination, ' ', '%20') || '|' || strftime(travel_date, '%d/%m/%Y')
              || '&px=1-0-0' END
"""

FARE_SEARCH_URLS_SQL = f"""
SELECT search_id, v AS vendor, {_URL} AS url
FROM (SELECT DISTINCT search_id, origin, destination, travel_date FROM fare_pages),
     (VALUES ('aerocart'), ('jetbasket'), ('flyquote')) vs(v)
"""

_KEPT = _PAGES + """,
kept AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY search_id, vendor
         ORDER BY captured_at DESC, page_id DESC) = 1),
route AS (SELECT search_id, origin, destination, travel_date FROM p
          QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY captured_at DESC, page_id DESC) = 1)
"""

FARE_COMPARISON_SQL = _KEPT + f""",
ranked AS (SELECT search_id, vendor AS v, airline, price,
             row_number() OVER (PARTITION BY search_id ORDER BY price,
               CASE vendor WHEN 'aerocart' THEN 1 WHEN 'jetbasket' THEN 2 ELSE 3 END) AS rn
           FROM kept WHERE price IS NOT NULL),
stats AS (SELECT search_id, count(price) AS n, min(price) AS lo, max(price) AS hi FROM kept GROUP BY search_id)
SELECT r.search_id, r.origin, r.destination, r.travel_date, w.v AS vendor, w.airline, w.price,
       (SELECT {_URL} FROM (SELECT w.v AS v, r.origin AS origin, r.destination AS destination,
                                   r.travel_date AS travel_date)) AS url,
       coalesce(s.n >= 2 AND s.lo = s.hi, false) AS all_equal
FROM route r LEFT JOIN ranked w ON w.search_id = r.search_id AND w.rn = 1
LEFT JOIN stats s ON s.search_id = r.search_id
"""

FARE_PRICE_MATRIX_SQL = _KEPT + """
SELECT r.search_id,
  max(price) FILTER (WHERE vendor = 'aerocart') AS aerocart_price,
  max(airline) FILTER (WHERE vendor = 'aerocart') AS aerocart_airline,
  max(price) FILTER (WHERE vendor = 'jetbasket') AS jetbasket_price,
  max(airline) FILTER (WHERE vendor = 'jetbasket') AS jetbasket_airline,
  max(price) FILTER (WHERE vendor = 'flyquote') AS flyquote_price,
  max(airline) FILTER (WHERE vendor = 'flyquote') AS flyquote_airline
FROM route r LEFT JOIN kept k ON k.search_id = r.search_id GROUP BY r.search_id
"""

FARE_VENDOR_WINS_SQL = f"""
WITH c AS ({FARE_COMPARISON_SQL})
SELECT origin, destination, vendor, count(*)::BIGINT AS wins, avg(price) AS avg_price,
       min(price) AS min_price
FROM c WHERE vendor IS NOT NULL GROUP BY ALL
"""
