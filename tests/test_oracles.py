"""Jobs compared with reference SQL run by DuckDB over the same tables."""

import pytest

from gantry.plans import quality, records, relational, text
from tests.helpers import duck_rows, normalize, same_multiset, spark_rows

CASES = [
    (text.ranked_word_count, text.RANKED_WORD_COUNT_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.line_tokens, text.LINE_TOKENS_SQL),
    (text.redelimit_lines, text.REDELIMIT_LINES_SQL),
    (text.max_tokens_per_line, text.MAX_TOKENS_PER_LINE_SQL),
    (text.lines_containing, text.LINES_CONTAINING_SQL),
    (text.pair_secondary_sort, text.PAIR_SECONDARY_SORT_SQL),
    (quality.audit_blank, quality.AUDIT_BLANK_SQL),
    (quality.audit_unique, quality.AUDIT_UNIQUE_SQL),
    (quality.audit_length, quality.AUDIT_LENGTH_SQL),
    (quality.audit_value_range, quality.AUDIT_VALUE_RANGE_SQL),
    (quality.audit_phone, quality.AUDIT_PHONE_SQL),
    (quality.audit_code_lookup, quality.AUDIT_CODE_LOOKUP_SQL),
    (quality.audit_time_range, quality.AUDIT_TIME_RANGE_SQL),
    (quality.audit_freshness, quality.AUDIT_FRESHNESS_SQL),
    (quality.closure_phone_audit, quality.CLOSURE_PHONE_AUDIT_SQL),
    (records.stb_user_merge, records.STB_USER_MERGE_SQL),
    (records.stb_line_fields, records.STB_LINE_FIELDS_SQL),
    (records.key_value_lines, records.KEY_VALUE_LINES_SQL),
    (records.resident_format_rows, records.RESIDENT_FORMAT_ROWS_SQL),
    (records.mask_person_columns, records.MASK_PERSON_COLUMNS_SQL),
    (relational.crossing_resident_join, relational.CROSSING_RESIDENT_JOIN_SQL),
    (relational.stays_hotel_lookup, relational.STAYS_HOTEL_LOOKUP_SQL),
    (relational.stays_per_id_type, relational.STAYS_PER_ID_TYPE_SQL),
    (relational.table_row_counts, relational.TABLE_ROW_COUNTS_SQL),
    (relational.nights_shifted_sum, relational.NIGHTS_SHIFTED_SUM_SQL),
    (relational.stays_ordered, relational.STAYS_ORDERED_SQL),
    (relational.latest_stays_top, relational.LATEST_STAYS_TOP_SQL),
    (relational.crossing_union_all, relational.CROSSING_UNION_ALL_SQL),
    (relational.comments_fill_nulls, relational.COMMENTS_FILL_NULLS_SQL),
    (relational.resident_age_next_year, relational.RESIDENT_AGE_NEXT_YEAR_SQL),
    (relational.crossing_sql_view, relational.CROSSING_SQL_VIEW_SQL),
    (relational.custom_reduce_per_key, relational.CUSTOM_REDUCE_PER_KEY_SQL),
]

ORDERED = {"ranked_word_count": None, "stays_ordered": None, "latest_stays_top": None,
           "pair_secondary_sort": (1, 2)}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(data_dir, sql)
    assert same_multiset(got, want), f"{job.__name__}: {len(got)} rows vs {len(want)} expected"
    name = job.__name__
    if name in ORDERED:
        keys = ORDERED[name]
        if keys is None:
            assert got == want
        else:
            assert [tuple(r[i] for i in keys) for r in got] == [tuple(r[i] for i in keys) for r in want]


def test_normalize_handles_nested():
    assert normalize([1.0000000001, (2, 3)]) == (1.0, (2, 3))
