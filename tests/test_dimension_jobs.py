import pytest

from helpers import assert_same_rows, duck
from tidewater.plans import dimension_jobs as dim
from tidewater.plans import dimension_sql as sql

CASES = [
    (dim.policy_key_hash, sql.POLICY_KEY_HASH_SQL),
    (dim.policy_record_hash, sql.POLICY_RECORD_HASH_SQL),
    (dim.person_audit_columns, sql.PERSON_AUDIT_COLUMNS_SQL),
    (dim.person_align_columns, sql.PERSON_ALIGN_COLUMNS_SQL),
    (dim.policy_changed_rows, sql.POLICY_CHANGED_ROWS_SQL),
    (dim.policy_unchanged_rows, sql.POLICY_UNCHANGED_ROWS_SQL),
    (dim.person_classify_changes, sql.PERSON_CLASSIFY_CHANGES_SQL),
    (dim.person_carried_rows, sql.PERSON_CARRIED_ROWS_SQL),
    (dim.person_inserted_rows, sql.PERSON_INSERTED_ROWS_SQL),
    (dim.person_new_versions, sql.PERSON_NEW_VERSIONS_SQL),
    (dim.person_expired_rows, sql.PERSON_EXPIRED_ROWS_SQL),
    (dim.insurance_snapshot_merge, sql.INSURANCE_SNAPSHOT_MERGE_SQL),
    (dim.insurance_delta_upserts, sql.INSURANCE_DELTA_UPSERTS_SQL),
    (dim.person_initial_load, sql.PERSON_INITIAL_LOAD_SQL),
    (dim.person_history_merge, sql.PERSON_HISTORY_MERGE_SQL),
    (dim.person_table_scan, sql.PERSON_TABLE_SCAN_SQL),
    (dim.insurance_append, sql.INSURANCE_APPEND_SQL),
    (dim.insurance_overwrite_partitions, sql.INSURANCE_OVERWRITE_PARTITIONS_SQL),
    (dim.person_flat_overwrite, sql.PERSON_FLAT_OVERWRITE_SQL),
    (dim.lineitem_duplicate_keys, sql.LINEITEM_DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), duck(sf001), query)
