"""Readers and writers: exact round trips on small rows the tests build."""

import json
import os

import pytest

from tessera.plans import history
from tessera.sources import (read_delimited, read_json_records, read_term_list, table_from_rows,
                             write_bracketed_text, write_predictions)
from tessera.sources.catalog import manage_tables
from tessera.sources.schemas import HISTORY_EVENTS


def test_json_records_multi_line(spark, tmp_out):
    # made-up event records, one multi-line JSON document
    recs = [{"date": "-300", "description": "Ptolemy", "lang": "en", "category1": "By place",
             "category2": "Greece", "granularity": "year"},
            {"date": None, "description": None, "lang": None, "category1": None,
             "category2": None, "granularity": None}]
    path = os.path.join(tmp_out, "events.json")
    with open(path, "w") as f:
        json.dump(recs, f, indent=2)
    df = read_json_records(spark, path, HISTORY_EVENTS, multi_line=True)
    assert [r.asDict() for r in df.collect()] == recs


def test_term_list_untrimmed(spark, sf001, tmp_out):
    terms = [r.term for r in spark.read.parquet(f"{sf001}/entity_terms.parquet").collect()]
    path = os.path.join(tmp_out, "terms.txt")
    with open(path, "w") as f:
        f.write("\n".join(terms) + "\n")
    assert [r.term for r in read_term_list(spark, path).collect()] == terms
    from_text = history.entity_mention_report(spark, sf001, terms_path=path)
    from_table = history.entity_mention_report(spark, sf001)
    assert sorted(map(tuple, from_text.collect())) == sorted(map(tuple, from_table.collect()))


def test_delimited_quoted_newline(spark, tmp_out):
    # made-up essays with a quoted line break and a semicolon separator
    path = os.path.join(tmp_out, "essays.csv")
    with open(path, "w") as f:
        f.write('text_id;full_text\nA1;"first line\nsecond ""quoted"" line"\nB2;plain\n')
    df = read_delimited(spark, path, sep=";", multi_line=True)
    assert sorted(map(tuple, df.collect())) == [("A1", 'first line\nsecond "quoted" line'),
                                                ("B2", "plain")]


def test_bracketed_text_and_refusal(spark, tmp_out):
    df = table_from_rows(spark, "entity string, n long", [("Ptolemy", 18), (None, 2)])
    out = os.path.join(tmp_out, "report")
    write_bracketed_text(df.coalesce(1), out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["[Ptolemy,18]", "[null,2]"]
    with pytest.raises(Exception):
        write_bracketed_text(df, out)


def test_predictions_csv(spark, tmp_out):
    df = table_from_rows(spark, "Id long, Predictions int", [(1, 1999), (2, 2004)])
    out = os.path.join(tmp_out, "pred")
    write_predictions(df.coalesce(1), out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["Id", "Predictions"]
    assert sorted(map(tuple, back.collect())) == [("1", "1999"), ("2", "2004")]


def test_manage_tables_order(spark, tmp_out):
    tables = {"parent": [("k", "string")], "child": [("k", "string"), ("v", "int")]}
    manage_tables(spark, "scratchdb", tables, "create", os.path.join(tmp_out, "t"))
    spark.createDataFrame([("a",)], "k string").write.insertInto("scratchdb.parent")
    assert spark.table("scratchdb.parent").count() == 1
    manage_tables(spark, "scratchdb", tables, "truncate")
    assert spark.table("scratchdb.parent").count() == 0
    manage_tables(spark, "scratchdb", tables, "drop")
    assert not spark.catalog.tableExists("scratchdb.child")
