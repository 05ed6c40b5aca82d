"""DuckDB SQL stating what the dimension jobs return, over the source tables
registered as views under their names.  Used to test the Spark jobs."""

POLICY_COLS = ["policyID", "statecode", "county", "eq_site_limit", "hu_site_limit", "tiv_2012",
               "construction", "line"]
POLICY_TRACKED = POLICY_COLS[1:]
PERSON_COLS = ["id", "first_name", "email", "gender"]
PERSON_TRACKED = PERSON_COLS[1:]


def _digest(cols, prefix=""):
    body = " || ".join(f"coalesce({prefix}{c}, 'null') || '_'" for c in cols)
    return f"sha256({body})"


_P_STORED = ("policyID, statecode, eq_site_limit, hu_site_limit, tiv_2012, construction, line, "
             f"{_digest(['policyID'])} AS primarykey, {_digest(POLICY_TRACKED)} AS recordhash, county")
_P_ALL = ", ".join(POLICY_COLS)
_PERSON_NEW = (f"id, first_name, email, {_digest(['id'])} AS primarykey, {_digest(PERSON_TRACKED)} AS recordhash")


def _clean(table, file, cols, key):
    """Distinct rows of a file whose key has no differing rows."""
    return (f"(SELECT * FROM (SELECT DISTINCT {', '.join(cols)} FROM {table} WHERE file_name = '{file}') "
            f"QUALIFY count(*) OVER (PARTITION BY {key}) = 1)")


def _ambiguous(table, file, cols, key):
    return (f"(SELECT {key} FROM (SELECT DISTINCT {', '.join(cols)} FROM {table} WHERE file_name = '{file}') "
            f"GROUP BY {key} HAVING count(*) > 1)")


POLICY_KEY_HASH_SQL = f"SELECT row_id, policyID, {_digest(['policyID'])} AS primarykey FROM policy_rows"

POLICY_RECORD_HASH_SQL = f"SELECT row_id, {_digest(POLICY_TRACKED)} AS recordhash FROM policy_rows"

_FILE_DATE = "CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)"

PERSON_AUDIT_COLUMNS_SQL = (f"SELECT row_id, 1::INTEGER AS activeflag, {_FILE_DATE} AS start_date, "
                            "DATE '9999-12-31' AS end_date FROM person_rows")

PERSON_ALIGN_COLUMNS_SQL = (f"SELECT row_id, {_PERSON_NEW}, {_FILE_DATE} AS start_date, DATE '9999-12-31' AS end_date, "
                            "1::INTEGER AS activeflag, gender FROM person_rows")

_SAME_POLICY = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in POLICY_COLS)

POLICY_CHANGED_ROWS_SQL = f"""
SELECT s.row_id, {', '.join('s.' + c for c in POLICY_COLS)},
       {_digest(['policyID'], 's.')} AS primarykey, {_digest(POLICY_TRACKED, 's.')} AS recordhash
FROM policy_rows s
WHERE s.file_name = 'insurance_2024-02-01.csv'
  AND NOT EXISTS (SELECT 1 FROM policy_rows t WHERE t.file_name = 'insurance_2024-01-01.csv' AND {_SAME_POLICY})
"""

POLICY_UNCHANGED_ROWS_SQL = f"""
SELECT t.row_id, {', '.join('t.' + c for c in POLICY_COLS)},
       {_digest(['policyID'], 't.')} AS primarykey, {_digest(POLICY_TRACKED, 't.')} AS recordhash
FROM policy_rows t
WHERE t.file_name = 'insurance_2024-01-01.csv'
  AND EXISTS (SELECT 1 FROM policy_rows s WHERE s.file_name = 'insurance_2024-02-01.csv' AND {_SAME_POLICY})
"""

_PAIRS = """
WITH t AS (SELECT * FROM person_history WHERE end_date = DATE '9999-12-31'),
     s AS (SELECT * FROM person_rows WHERE file_name = 'personal_2024-01-01.csv'),
     pairs AS (
       SELECT t.id AS t_id, t.first_name AS t_first_name, t.email AS t_email, t.primarykey AS t_primarykey,
              t.recordhash AS t_recordhash, t.start_date AS t_start_date, t.end_date AS t_end_date,
              t.activeflag AS t_activeflag, t.gender AS t_gender, t.end_date IS NOT NULL AS has_t,
              s.row_id AS s_row_id, s.id AS s_id, s.first_name AS s_first_name, s.email AS s_email,
              s.gender AS s_gender, s.row_id IS NOT NULL AS has_s,
              CASE WHEN t.end_date IS NULL THEN 'INSERT'
                   WHEN s.row_id IS NULL THEN 'NOACTION'
                   WHEN t.first_name IS DISTINCT FROM s.first_name OR t.email IS DISTINCT FROM s.email
                        OR t.gender IS DISTINCT FROM s.gender THEN 'UPSERT'
                   ELSE 'NOACTION' END AS action
       FROM t FULL OUTER JOIN s ON t.id IS NOT DISTINCT FROM s.id
       UNION ALL
       SELECT id, first_name, email, primarykey, recordhash, start_date, end_date, activeflag, gender, TRUE,
              NULL, NULL, NULL, NULL, NULL, FALSE, 'NOACTION'
       FROM person_history WHERE end_date <> DATE '9999-12-31')
"""

PERSON_CLASSIFY_CHANGES_SQL = _PAIRS + """
SELECT coalesce(t_id, s_id) AS id, t_start_date AS target_start_date, t_end_date AS target_end_date,
       s_row_id AS source_row_id, action FROM pairs
"""

_T_COLS = ("t_id AS id, t_first_name AS first_name, t_email AS email, t_primarykey AS primarykey, "
           "t_recordhash AS recordhash, t_start_date AS start_date")

PERSON_CARRIED_ROWS_SQL = _PAIRS + f"""
SELECT {_T_COLS}, t_end_date AS end_date, t_activeflag AS activeflag, t_gender AS gender
FROM pairs WHERE action = 'NOACTION' AND has_t
"""

_S_NEW = (f"s_id AS id, s_first_name AS first_name, s_email AS email, {_digest(['id'], 's_')} AS primarykey, "
          f"{_digest(PERSON_TRACKED, 's_')} AS recordhash, DATE '2024-01-01' AS start_date, "
          "DATE '9999-12-31' AS end_date, 1::INTEGER AS activeflag, s_gender AS gender")

PERSON_INSERTED_ROWS_SQL = _PAIRS + f"SELECT {_S_NEW} FROM pairs WHERE action = 'INSERT'"

PERSON_NEW_VERSIONS_SQL = _PAIRS + f"SELECT {_S_NEW} FROM pairs WHERE action = 'UPSERT'"

PERSON_EXPIRED_ROWS_SQL = _PAIRS + f"""
SELECT {_T_COLS}, DATE '2023-12-31' AS end_date, 0::INTEGER AS activeflag, t_gender AS gender
FROM pairs WHERE action = 'UPSERT'
"""

_JAN = _clean("policy_rows", "insurance_2024-01-01.csv", POLICY_COLS, "policyID")
_FEB = _clean("policy_rows", "insurance_2024-02-01.csv", POLICY_COLS, "policyID")
_FEB_AMB = _ambiguous("policy_rows", "insurance_2024-02-01.csv", POLICY_COLS, "policyID")

INSURANCE_SNAPSHOT_MERGE_SQL = f"""
SELECT {_P_STORED} FROM {_FEB} f
UNION ALL
SELECT {_P_STORED} FROM {_JAN} j
WHERE EXISTS (SELECT 1 FROM {_FEB_AMB} a WHERE a.policyID IS NOT DISTINCT FROM j.policyID)
"""


def _upsert(base, delta_file):
    clean = _clean("policy_rows", delta_file, POLICY_COLS, "policyID")
    return (f"(SELECT * FROM {clean} UNION ALL SELECT * FROM {base} b WHERE NOT EXISTS "
            f"(SELECT 1 FROM {clean} c WHERE c.policyID IS NOT DISTINCT FROM b.policyID))")


_JUNE = _clean("policy_rows", "insurance_2024-06-01.csv", POLICY_COLS, "policyID")
INSURANCE_DELTA_UPSERTS_SQL = (
    f"SELECT {_P_STORED} FROM "
    + _upsert(_upsert(_JUNE, "insurance_delta_2024-06-15.csv"), "insurance_delta_2024-07-15.csv")
)

_PJAN = _clean("person_rows", "personal_2024-01-01.csv", PERSON_COLS, "id")

PERSON_INITIAL_LOAD_SQL = (f"SELECT {_PERSON_NEW}, DATE '2024-01-01' AS start_date, DATE '9999-12-31' AS end_date, "
                           f"1::INTEGER AS activeflag, gender FROM {_PJAN}")

PERSON_HISTORY_MERGE_SQL = f"""
WITH s AS (SELECT * FROM {_PJAN}),
     open_v AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_open FROM person_history
                WHERE end_date = DATE '9999-12-31'),
     matched AS (
       SELECT o.*, s.present IS NOT NULL AS in_file,
              (o.first_name IS DISTINCT FROM s.first_name OR o.email IS DISTINCT FROM s.email
               OR o.gender IS DISTINCT FROM s.gender) AS differs
       FROM open_v o LEFT JOIN (SELECT *, TRUE AS present FROM s) s ON o.id IS NOT DISTINCT FROM s.id)
SELECT id, first_name, email, primarykey, recordhash, start_date, end_date, activeflag, gender
FROM person_history WHERE end_date <> DATE '9999-12-31'
UNION ALL
SELECT id, first_name, email, primarykey, recordhash, start_date,
       CASE WHEN n_open = 1 AND in_file AND differs THEN DATE '2023-12-31' ELSE end_date END,
       CASE WHEN n_open = 1 AND in_file AND differs THEN 0 ELSE activeflag END, gender
FROM matched
UNION ALL
SELECT {_PERSON_NEW}, DATE '2024-01-01', DATE '9999-12-31', 1::INTEGER, gender
FROM s
WHERE NOT EXISTS (SELECT 1 FROM open_v o WHERE o.id IS NOT DISTINCT FROM s.id AND
                  (o.n_open > 1 OR (o.first_name IS NOT DISTINCT FROM s.first_name AND
                   o.email IS NOT DISTINCT FROM s.email AND o.gender IS NOT DISTINCT FROM s.gender)))
"""

PERSON_TABLE_SCAN_SQL = "SELECT * FROM person_history"

INSURANCE_APPEND_SQL = (f"SELECT {_P_STORED} FROM policy_rows WHERE file_name IN "
                        "('insurance_2024-06-01.csv', 'insurance_delta_2024-06-15.csv')")

INSURANCE_OVERWRITE_PARTITIONS_SQL = f"""
SELECT {_P_STORED} FROM policy_rows WHERE file_name = 'insurance_delta_2024-06-15.csv'
UNION ALL
SELECT {_P_STORED} FROM policy_rows j WHERE file_name = 'insurance_2024-06-01.csv'
  AND NOT EXISTS (SELECT 1 FROM policy_rows d WHERE d.file_name = 'insurance_delta_2024-06-15.csv'
                  AND d.county IS NOT DISTINCT FROM j.county)
"""

PERSON_FLAT_OVERWRITE_SQL = """
SELECT id, first_name, email, gender FROM person_rows WHERE file_name = 'personal_2024-02-01.csv'
UNION ALL
SELECT id, first_name, email, gender FROM person_rows j WHERE file_name = 'personal_2024-01-01.csv'
  AND NOT EXISTS (SELECT 1 FROM person_rows f WHERE f.file_name = 'personal_2024-02-01.csv'
                  AND f.id IS NOT DISTINCT FROM j.id)
"""

LINEITEM_DUPLICATE_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lineitem d
         WHERE d.l_orderkey = l.l_orderkey AND d.l_linenumber IS NOT DISTINCT FROM l.l_linenumber)) AS n_distinct_rows
FROM lineitem l GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
"""
