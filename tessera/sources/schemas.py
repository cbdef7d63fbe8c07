"""Explicit schemas of the tables the jobs read.

Reading with a declared schema keeps jobs from inferring types from data
and makes a changed input fail loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HISTORY_EVENTS = _struct(
    ("date", S), ("description", S), ("lang", S),
    ("category1", S), ("category2", S), ("granularity", S),
)

ENTITY_TERMS = _struct(("term", S))

DEPARTMENT = _struct(("dept_name", S), ("building", S), ("budget", T.DecimalType(12, 2)))

COURSE = _struct(
    ("course_id", S), ("title", S), ("dept_name", S), ("credits", T.DecimalType(2, 0)),
)

STUDENT = _struct(("ID", S), ("name", S), ("dept_name", S), ("tot_cred", S))

SECTION = _struct(
    ("load_id", L), ("course_id", S), ("sec_id", S), ("semester", S),
    ("year", T.DecimalType(4, 0)), ("building", S), ("room_number", S),
    ("time_slot_id", S),
)

TAKES = _struct(
    ("load_id", L), ("ID", S), ("course_id", S), ("sec_id", S), ("semester", S),
    ("year", T.DecimalType(4, 0)), ("grade", S), ("recorded_at", T.TimestampNTZType()),
)

FUNC_DEP = _struct(("table_name", S), ("a", S), ("b", S))

BANK_CONTACTS = _struct(
    ("contact_id", L), ("age", I), ("job", S), ("marital", S), ("education", S),
    ("default", S), ("balance", L), ("housing", S), ("loan", S), ("contact", S),
    ("day", I), ("month", S), ("duration", I), ("campaign", I), ("pdays", I),
    ("previous", I), ("poutcome", S), ("y", S),
)

ESSAY_SCORES = ["cohesion", "syntax", "vocabulary", "phraseology", "grammar", "conventions"]

ESSAYS = _struct(("text_id", S), ("full_text", S), *[(c, D) for c in ESSAY_SCORES])

# The 90 timbre features in model order: 12 averages, then 78 covariances.
SONG_FEATURES = [f"timbre_avg_{i}" for i in range(1, 13)] + [
    f"timbre_cov_{i}" for i in range(1, 79)
]

SONGS = _struct(("song_id", L), ("year", I), *[(c, D) for c in SONG_FEATURES])

FARE_PAGES = _struct(
    ("page_id", L), ("search_id", L), ("vendor", S), ("origin", S),
    ("destination", S), ("travel_date", T.DateType()),
    ("captured_at", T.TimestampNTZType()), ("html", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "history_events": HISTORY_EVENTS,
    "entity_terms": ENTITY_TERMS,
    "department": DEPARTMENT,
    "course": COURSE,
    "student": STUDENT,
    "section": SECTION,
    "takes": TAKES,
    "func_dep": FUNC_DEP,
    "bank_contacts": BANK_CONTACTS,
    "essays": ESSAYS,
    "songs": SONGS,
    "fare_pages": FARE_PAGES,
}
