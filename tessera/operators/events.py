"""Event analytics: entity mentions per category pair, events per year.

Entity matching is a case-sensitive literal substring test. The way depends on
the size of the term list: a few terms are tested one by one with ``instr``; up
to a checked size, one automaton holds all terms and reads each description
once, however many terms there are; a list of any larger size is matched
through an equi-join of each term's first three characters with the distinct
strings of up to three characters in each description, then verified with
``instr``. All ways give the same rows, in batches and in streams.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import is_blank, leading_year
from tessera.operators.relational import rank_by_count
from tessera.session import ship_package

# Longest term list that is tested term by term.
FEW_TERMS = 100
# Largest term list that every task holds, in characters of all terms together.
BROADCAST_CHARACTERS = 1_000_000
GRAM = 3


def clean_terms(terms: DataFrame, col: str = "term") -> DataFrame:
    """Distinct terms as stored; empty and white-space-only terms dropped."""
    return (terms.select(F.col(col).alias("entity"))
            .where(F.col("entity").isNotNull() & ~is_blank("entity"))
            .distinct())


def countable_events(events: DataFrame) -> DataFrame:
    return (events.select("description", "category1", "category2")
            .where(F.col("description").isNotNull() & F.col("category1").isNotNull()
                   & F.col("category2").isNotNull()))


def entity_counts(events: DataFrame, entity: str) -> DataFrame:
    """Events mentioning one entity, per (category1, category2)."""
    hits = countable_events(events).where(F.instr("description", F.lit(entity)) > 0)
    return (hits.groupBy("category1", "category2").count()
            .select(F.lit(entity).alias("entity"), "category1", "category2", "count"))


def _mentions_broadcast(ev: DataFrame, terms: DataFrame) -> DataFrame:
    return ev.join(F.broadcast(terms), F.instr(ev.description, terms.entity) > 0)


def _mentions_by_automaton(ev: DataFrame, terms: DataFrame) -> DataFrame:
    """Substring search for all terms in one pass over each description."""
    words = [r.entity for r in terms.collect()]

    def found(descriptions: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for word in words:
            automaton.add_word(word, word)
        automaton.make_automaton()
        for batch in descriptions:
            yield batch.map(lambda text: list({word for _, word in automaton.iter(text)}), na_action="ignore")

    ship_package(ev.sparkSession)
    return ev.withColumn("entity", F.explode(F.pandas_udf(found, "array<string>")("description")))


def _mentions_by_gram(ev: DataFrame, terms: DataFrame) -> DataFrame:
    """Substring join for large term lists; no pair of rows is compared unless
    the term's beginning occurs in the description. A term has one beginning
    and a description lists each string once, so no pair is found twice."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("description"), F.lit(1)))

    def of_length(n: int) -> Column:
        return F.transform(starts, lambda i: F.substring(F.col("description"), i, F.lit(n)))

    grams = F.array_distinct(F.concat(*[of_length(n) for n in range(1, GRAM + 1)]))
    begun = terms.withColumn("gram", F.substring("entity", 1, GRAM))
    return (ev.withColumn("gram", F.explode(grams)).join(begun, "gram")
            .where(F.instr(F.col("description"), F.col("entity")) > 0))


def mentions(events: DataFrame, terms: DataFrame, keep: list[str], few: int = FEW_TERMS,
             broadcast_characters: int = BROADCAST_CHARACTERS) -> DataFrame:
    """One row per (event, mentioned entity) with the ``keep`` columns.

    Up to ``few`` terms are tested one by one. More terms go into one
    automaton while they have at most ``broadcast_characters`` together, and
    through the equi-join on term beginnings beyond that. ``events`` needs a
    ``description`` column.
    """
    ents = clean_terms(terms)
    size = ents.agg(F.count("*").alias("terms"),
                    F.coalesce(F.sum(F.length("entity")), F.lit(0)).alias("characters")).first()
    if size.characters > broadcast_characters:
        found = _mentions_by_gram(events, ents)
    elif size.terms > few:
        found = _mentions_by_automaton(events, ents)
    else:
        found = _mentions_broadcast(events, ents)
    return found.select(*keep, "entity")


def entity_list_counts(events: DataFrame, terms: DataFrame, few: int = FEW_TERMS,
                       broadcast_characters: int = BROADCAST_CHARACTERS) -> DataFrame:
    """Per listed entity, events mentioning it per (category1, category2).

    An event counts once per entity and may count for several entities;
    entities with no mention have no row. The limits are those of ``mentions``.
    """
    hits = mentions(countable_events(events), terms, ["category1", "category2"], few, broadcast_characters)
    return (hits.groupBy("entity", "category1", "category2").count()
            .select("entity", "category1", "category2", "count"))


def year_granular(events: DataFrame) -> DataFrame:
    """Events whose granularity contains lower-case ``year``."""
    return events.where(F.col("granularity").contains("year"))


def year_counts(events: DataFrame) -> DataFrame:
    """Year-granular events per leading year (``date int, count long``)."""
    years = year_granular(events).select(leading_year("date").alias("date"))
    return years.where(F.col("date").isNotNull()).groupBy("date").count()


def year_ranks(events: DataFrame, name: str = "Rank") -> DataFrame:
    """``year_counts`` with ``1 +`` the number of busier years."""
    return rank_by_count(year_counts(events), name=name).select("date", "count", name)


def date_counts(events: DataFrame) -> DataFrame:
    """Year-granular events per raw, untouched date string."""
    return (year_granular(events).where(F.col("date").isNotNull())
            .groupBy("date").count())


def date_ranks(events: DataFrame, name: str = "rank") -> DataFrame:
    return rank_by_count(date_counts(events), name=name).select("date", "count", name)
