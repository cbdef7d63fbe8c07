"""Jobs over historical event records and the entity list.

Each job reads ``history_events`` (and ``entity_terms``) from a data folder
with the declared schema. Reports are written to ``out``, by default a new
scratch folder. Reference SQL for DuckDB sits beside each job; the
tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import leading_year as ev_year
from tessera.operators import events as ev
from tessera.session import cut_lineage, scratch_path
from tessera.sources import read_table, read_term_list, write_bracketed_text


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_events")


def _reported(result: DataFrame, path: str) -> DataFrame:
    """Writes the rows as bracketed text to the new folder ``path`` and returns them, computed once."""
    result = cut_lineage(result)
    write_bracketed_text(result, path)
    return result


def entity_mention_report(spark: SparkSession, data_dir: str, out: str | None = None,
                          terms_path: str | None = None) -> DataFrame:
    """Mentions of every listed entity per category pair.

    The term list comes from the ``entity_terms`` table, or from a text file
    with one untrimmed term per line when ``terms_path`` is given. The rows
    are also written as bracketed text lines to the new folder ``out`` (an
    existing folder is refused).
    """
    terms = (read_term_list(spark, terms_path) if terms_path
             else read_table(spark, data_dir, "entity_terms"))
    result = ev.entity_list_counts(_events(spark, data_dir), terms)
    return _reported(result, out or scratch_path(spark, "entity_mention_report"))


def single_entity_counts(spark: SparkSession, data_dir: str,
                         entity: str = "Valmora") -> DataFrame:
    """Mentions of one entity, used exactly as given, per category pair."""
    return ev.entity_counts(_events(spark, data_dir), entity)


def year_event_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Year-granular events per leading year, in year order."""
    result = ev.year_counts(_events(spark, data_dir)).orderBy("date")
    return _reported(result, out or scratch_path(spark, "year_event_report"))


def year_rank_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Years ranked by event count, busiest first; ties share a rank."""
    result = ev.year_ranks(_events(spark, data_dir)).orderBy(
        F.col("count").desc(), F.col("date"))
    return _reported(result, out or scratch_path(spark, "year_rank_report"))


def date_count_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Year-granular events per raw date string."""
    result = ev.date_counts(_events(spark, data_dir))
    return _reported(result, out or scratch_path(spark, "date_count_report"))


def date_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date strings ranked by event count, busiest first."""
    return ev.date_ranks(_events(spark, data_dir)).orderBy(
        F.col("count").desc(), F.col("date"))


def entity_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of every listed entity per leading year of year-granular
    events: when each entity is talked about. Same matching rules as the
    entity report (categories need not be set); events without a valid
    year are left out."""
    events = ev.year_granular(_events(spark, data_dir)).select(
        "description", ev_year("date").alias("year")).where(
        F.col("description").isNotNull() & F.col("year").isNotNull())
    hits = ev.mentions(events, read_table(spark, data_dir, "entity_terms"), ["year"])
    return hits.groupBy("entity", "year").count()


ENTITY_MENTION_REPORT_SQL = """
WITH terms AS (
  SELECT DISTINCT term AS entity FROM entity_terms
  WHERE term IS NOT NULL AND NOT regexp_full_match(term, '\\s*')
)
SELECT t.entity, e.category1, e.category2, count(*)::BIGINT AS count
FROM history_events e JOIN terms t ON instr(e.description, t.entity) > 0
WHERE e.description IS NOT NULL AND e.category1 IS NOT NULL AND e.category2 IS NOT NULL
GROUP BY ALL
"""

SINGLE_ENTITY_COUNTS_SQL = """
SELECT 'Valmora' AS entity, category1, category2, count(*)::BIGINT AS count
FROM history_events
WHERE instr(description, 'Valmora') > 0 AND category1 IS NOT NULL AND category2 IS NOT NULL
GROUP BY ALL
"""

_YEARS = """
  SELECT TRY_CAST(split_part(date, '/', 1) AS INTEGER) AS date
  FROM history_events
  WHERE contains(granularity, 'year') AND regexp_full_match(split_part(date, '/', 1), '-?[0-9]+')
"""

YEAR_EVENT_REPORT_SQL = f"""
SELECT date, count(*)::BIGINT AS count FROM ({_YEARS}) WHERE date IS NOT NULL
GROUP BY date ORDER BY date
"""

YEAR_RANK_REPORT_SQL = f"""
SELECT date, count, (rank() OVER (ORDER BY count DESC))::INTEGER AS "Rank" FROM (
  SELECT date, count(*)::BIGINT AS count FROM ({_YEARS}) WHERE date IS NOT NULL GROUP BY date
) ORDER BY count DESC, date
"""

DATE_COUNT_REPORT_SQL = """
SELECT date, count(*)::BIGINT AS count FROM history_events
WHERE date IS NOT NULL AND contains(granularity, 'year') GROUP BY date
"""

DATE_RANK_REPORT_SQL = f"""
SELECT date, count, (rank() OVER (ORDER BY count DESC))::INTEGER AS rank
FROM ({DATE_COUNT_REPORT_SQL}) ORDER BY count DESC, date
"""

ENTITY_YEAR_COUNTS_SQL = f"""
WITH terms AS (
  SELECT DISTINCT term AS entity FROM entity_terms
  WHERE term IS NOT NULL AND NOT regexp_full_match(term, '\\s*')
),
e AS (SELECT description, TRY_CAST(split_part(date, '/', 1) AS INTEGER) AS year FROM history_events
      WHERE contains(granularity, 'year') AND regexp_full_match(split_part(date, '/', 1), '-?[0-9]+')
        AND description IS NOT NULL)
SELECT t.entity, e.year, count(*)::BIGINT AS count
FROM e JOIN terms t ON instr(e.description, t.entity) > 0 WHERE e.year IS NOT NULL GROUP BY ALL
"""
