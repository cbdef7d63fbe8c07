"""Every job with reference SQL matches DuckDB on sf0.01 and on the odd
tables (NULLs, repeated rows and repeated keys)."""

import os

import pytest

from tessera_support import assert_same, data_root
from tessera.plans import contacts, enrolments, essays, fares, history, songs, university

PAIRS = {
    "entity_mention_report": (history.entity_mention_report, history.ENTITY_MENTION_REPORT_SQL),
    "single_entity_counts": (history.single_entity_counts, history.SINGLE_ENTITY_COUNTS_SQL),
    "year_event_report": (history.year_event_report, history.YEAR_EVENT_REPORT_SQL),
    "year_rank_report": (history.year_rank_report, history.YEAR_RANK_REPORT_SQL),
    "date_count_report": (history.date_count_report, history.DATE_COUNT_REPORT_SQL),
    "date_rank_report": (history.date_rank_report, history.DATE_RANK_REPORT_SQL),
    "schema_conformance": (university.schema_conformance, university.SCHEMA_CONFORMANCE_SQL),
    "not_null_violations": (university.not_null_violations, university.NOT_NULL_VIOLATIONS_SQL),
    "check_violations": (university.check_violations, university.CHECK_VIOLATIONS_SQL),
    "primary_key_violations": (university.primary_key_violations,
                               university.PRIMARY_KEY_VIOLATIONS_SQL),
    "foreign_key_violations": (university.foreign_key_violations,
                               university.FOREIGN_KEY_VIOLATIONS_SQL),
    "university_integrity_audit": (university.university_integrity_audit,
                                   university.UNIVERSITY_INTEGRITY_AUDIT_SQL),
    "department_delete": (university.department_delete, university.DEPARTMENT_DELETE_SQL),
    "department_merge": (university.department_merge, university.DEPARTMENT_MERGE_SQL),
    "course_delete_cascade": (university.course_delete_cascade,
                              university.COURSE_DELETE_CASCADE_SQL),
    "fd_violations": (university.fd_violations, university.FD_VIOLATIONS_SQL),
    "fd_conflicts": (university.fd_conflicts, university.FD_CONFLICTS_SQL),
    "fd_checked_insert": (university.fd_checked_insert, university.FD_CHECKED_INSERT_SQL),
    "takes_insert_ignore": (enrolments.takes_insert_ignore, enrolments.TAKES_INSERT_IGNORE_SQL),
    "takes_upsert": (enrolments.takes_upsert, enrolments.TAKES_UPSERT_SQL),
    "takes_conditional_upsert": (enrolments.takes_conditional_upsert,
                                 enrolments.TAKES_CONDITIONAL_UPSERT_SQL),
    "takes_checked_insert": (enrolments.takes_checked_insert, enrolments.TAKES_CHECKED_INSERT_SQL),
    "student_credit_update": (enrolments.student_credit_update,
                              enrolments.STUDENT_CREDIT_UPDATE_SQL),
    "university_purge": (university.university_purge, university.UNIVERSITY_PURGE_SQL),
    "fd_discovery": (university.fd_discovery, university.FD_DISCOVERY_SQL),
    "grade_update": (enrolments.grade_update, enrolments.GRADE_UPDATE_SQL),
    "takes_delete_orphans": (enrolments.takes_delete_orphans,
                             enrolments.TAKES_DELETE_ORPHANS_SQL),
    "takes_change_feed": (enrolments.takes_change_feed, enrolments.TAKES_CHANGE_FEED_SQL),
    "year_partition_routing": (enrolments.year_partition_routing,
                               enrolments.YEAR_PARTITION_ROUTING_SQL),
    "year_partition_move": (enrolments.year_partition_move, enrolments.YEAR_PARTITION_MOVE_SQL),
    "fare_blocks": (fares.fare_blocks, fares.FARE_BLOCKS_SQL),
    "fare_offer_fields": (fares.fare_offer_fields, fares.FARE_OFFER_FIELDS_SQL),
    "fare_price_clean": (fares.fare_price_clean, fares.FARE_PRICE_CLEAN_SQL),
    "fare_search_urls": (fares.fare_search_urls, fares.FARE_SEARCH_URLS_SQL),
    "fare_comparison": (fares.fare_comparison, fares.FARE_COMPARISON_SQL),
    "fare_price_matrix": (fares.fare_price_matrix, fares.FARE_PRICE_MATRIX_SQL),
    "fare_vendor_wins": (fares.fare_vendor_wins, fares.FARE_VENDOR_WINS_SQL),
    "entity_year_counts": (history.entity_year_counts, history.ENTITY_YEAR_COUNTS_SQL),
    "essay_sentences": (essays.essay_sentences, essays.ESSAY_SENTENCES_SQL),
    "essay_tokens": (essays.essay_tokens, essays.ESSAY_TOKENS_SQL),
    "essay_lengths": (essays.essay_lengths, essays.ESSAY_LENGTHS_SQL),
    "essay_vocabulary": (essays.essay_vocabulary, essays.ESSAY_VOCABULARY_SQL),
    "essay_tfidf": (essays.essay_tfidf, essays.ESSAY_TFIDF_SQL),
    "essay_ordered_split": (essays.essay_ordered_split, essays.ESSAY_ORDERED_SPLIT_SQL),
    "essay_baseline_error": (essays.essay_baseline_error, essays.ESSAY_BASELINE_ERROR_SQL),
    "song_minmax_scale": (songs.song_minmax_scale, songs.SONG_MINMAX_SCALE_SQL),
    "song_feature_pooling": (songs.song_feature_pooling, songs.SONG_FEATURE_POOLING_SQL),
    "nearest_centre": (contacts.nearest_centre, contacts.NEAREST_CENTRE_SQL),
    "clustering_cost": (contacts.clustering_cost, contacts.CLUSTERING_COST_SQL),
    "cluster_balance": (contacts.cluster_balance, contacts.CLUSTER_BALANCE_SQL),
    "cluster_centre_update": (contacts.cluster_centre_update, contacts.CLUSTER_CENTRE_UPDATE_SQL),
    "equal_colour_slice": (contacts.equal_colour_slice, contacts.EQUAL_COLOUR_SLICE_SQL),
    "red_blue_distances": (contacts.red_blue_distances, contacts.RED_BLUE_DISTANCES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, name, folder):
    data = os.path.join(data_root(), folder)
    job, sql = PAIRS[name]
    assert_same(job(spark, data), data, sql)
