"""Offer comparison over captured fare search pages.

Pages are parsed where they are read (block text, airline, price), so only
a few small fields travel through the shuffle; each search is then reduced
in one aggregate that keeps every vendor's latest page side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import trim_ws


@dataclass(frozen=True)
class Vendor:
    name: str
    priority: int          # lower wins a price tie
    block_tag: str         # opening tag of the result block
    price_from_end: int    # price line counted from the end of the block


# The three vendors, in priority order, with their result block tags.
VENDORS = [
    Vendor("aerocart", 1, '<div class="fl-card">', 2),
    Vendor("jetbasket", 2, '<div class="result-row" data-rank="1">', 2),
    Vendor("flyquote", 3, '<div id="ResultDiv_0">', 3),
]


def _by_vendor(vendor: Column, values: dict[str, Column]) -> Column:
    out = None
    for name, v in values.items():
        out = F.when(vendor == name, v) if out is None else out.when(vendor == name, v)
    return out


def parse_page(pages: DataFrame, vendors=VENDORS) -> DataFrame:
    """Adds ``lines``, ``airline``, ``price_text`` and ``price`` to pages."""
    tag = _by_vendor(F.col("vendor"), {v.name: F.lit(v.block_tag) for v in vendors})
    from_end = _by_vendor(F.col("vendor"), {v.name: F.lit(v.price_from_end) for v in vendors})
    start = F.instr(F.col("html"), tag)
    block = F.substring_index(F.col("html").substr(start, F.length("html")), "</div>", 1)
    text = F.regexp_replace(block, "<[^>]*>", "")
    lines = F.filter(F.transform(F.split(text, r"\r\n|\r|\n"), lambda x: trim_ws(x)),
                     lambda x: x != "")
    out = pages.withColumn("lines", F.when(start > 0, lines))
    out = out.withColumn("airline", F.try_element_at("lines", F.lit(1)))
    out = out.withColumn("price_text", F.when(
        F.size("lines") >= from_end, F.try_element_at("lines", -from_end)))
    return out.withColumn("price", clean_price("price_text"))


def clean_price(c: str | Column) -> Column:
    """Whole-number price from text such as ``₹ 1,05,499``; NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(c, "[₹ ,]", "")
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("long"))


def search_url(vendor: Column, origin: Column, destination: Column, day: Column) -> Column:
    """The vendor's search address for one search."""
    o_full, d_full = F.replace(origin, F.lit(" "), F.lit("%20")), \
        F.replace(destination, F.lit(" "), F.lit("%20"))
    o3, d3 = F.substring(origin, 1, 3), F.substring(destination, 1, 3)
    return _by_vendor(vendor, {
        "aerocart": F.concat(F.lit("https://aerocart.example/flights/search/"), o_full, F.lit("/"),
                             d_full, F.lit("/1/0/0/E/"), F.date_format(day, "yyyy-MM-dd")),
        "jetbasket": F.concat(F.lit("https://jetbasket.example/travel/flights/search?trips="),
                              o3, F.lit("-"), d3, F.lit("-"), F.date_format(day, "ddMMyyyy"),
                              F.lit("&travellers=1-0-0&class=e")),
        "flyquote": F.concat(F.lit("https://flyquote.example/FlightList/Index?srch="), o_full,
                             F.lit("|"), d_full, F.lit("|"), F.date_format(day, "dd/MM/yyyy"),
                             F.lit("&px=1-0-0")),
    })


def search_urls(pages: DataFrame, vendors=VENDORS) -> DataFrame:
    """One URL per captured search and vendor."""
    searches = pages.select("search_id", "origin", "destination", "travel_date").distinct()
    names = F.array(*[F.lit(v.name) for v in vendors])
    return searches.select("*", F.explode(names).alias("vendor")).select(
        "search_id", "vendor",
        search_url(F.col("vendor"), F.col("origin"), F.col("destination"),
                   F.col("travel_date")).alias("url"))


def latest_offers(parsed: DataFrame, vendors=VENDORS) -> DataFrame:
    """Per search: its route and date, and for each vendor the airline and
    price of that vendor's latest page (latest capture, then highest page).

    One aggregate keyed on ``search_id``; every vendor's pick is a
    ``max_by`` over that vendor's rows only, which is order-independent and
    so also serves streams that deliver pages late.
    """
    latest = F.struct("captured_at", "page_id")
    aggs = [F.max_by(F.struct("origin", "destination", "travel_date"), latest).alias("_route")]
    for v in vendors:
        mine = F.col("vendor") == v.name
        aggs.append(F.max_by(F.when(mine, F.struct("airline", "price", "page_id")),
                             F.when(mine, latest)).alias(f"_{v.name}"))
    return parsed.groupBy("search_id").agg(*aggs)


def cheapest(wide: DataFrame, vendors=VENDORS) -> DataFrame:
    """The cheapest vendor per search; the earlier vendor wins a tie;
    ``all_equal`` when two or more vendors have a price and all are equal."""
    offers = F.array(*[F.struct(F.col(f"_{v.name}.price").alias("price"),
                                F.lit(v.priority).alias("priority"),
                                F.lit(v.name).alias("vendor"),
                                F.col(f"_{v.name}.airline").alias("airline"))
                       for v in vendors])
    priced = F.filter(offers, lambda o: o["price"].isNotNull())
    win = F.array_min(priced)
    prices = F.transform(priced, lambda o: o["price"])
    return wide.select(
        "search_id", F.col("_route.origin").alias("origin"),
        F.col("_route.destination").alias("destination"),
        F.col("_route.travel_date").alias("travel_date"),
        win["vendor"].alias("vendor"), win["airline"].alias("airline"),
        win["price"].alias("price"),
        search_url(win["vendor"], F.col("_route.origin"), F.col("_route.destination"),
                   F.col("_route.travel_date")).alias("url"),
        ((F.size(priced) >= 2) & (F.array_min(prices) == F.array_max(prices))).alias("all_equal"))


def price_matrix(wide: DataFrame, vendors=VENDORS) -> DataFrame:
    cols = ["search_id"]
    for v in vendors:
        cols += [F.col(f"_{v.name}.price").alias(f"{v.name}_price"),
                 F.col(f"_{v.name}.airline").alias(f"{v.name}_airline")]
    return wide.select(*cols)
