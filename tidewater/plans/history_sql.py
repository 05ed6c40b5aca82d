"""DuckDB SQL stating what the stored-history jobs return (tests only)."""

from tidewater.plans.dimension_sql import PERSON_TRACKED, _digest

PERSON_POINT_IN_TIME_SQL = """
SELECT id, first_name, email, primarykey, recordhash, start_date, end_date, activeflag, gender
FROM person_history WHERE start_date <= DATE '2023-06-30' AND DATE '2023-06-30' <= end_date
"""

PERSON_CURRENT_VIEW_SQL = """
SELECT id, first_name, email, gender, primarykey, recordhash, start_date
FROM person_history WHERE end_date = DATE '9999-12-31'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_date DESC, recordhash NULLS FIRST,
        first_name NULLS FIRST, email NULLS FIRST, gender NULLS FIRST, primarykey NULLS FIRST) = 1
"""

PERSON_DIGEST_MISMATCH_SQL = f"""
SELECT id, start_date, end_date, primarykey <> {_digest(['id'])} AS bad_primarykey,
       recordhash <> {_digest(PERSON_TRACKED)} AS bad_recordhash
FROM person_history
WHERE primarykey <> {_digest(['id'])} OR recordhash <> {_digest(PERSON_TRACKED)}
"""

PERSON_CHANGE_LOG_SQL = """
WITH o AS (
  SELECT id, start_date, lag(start_date) OVER w AS from_start_date,
         first_name, lag(first_name) OVER w AS p_first_name,
         email, lag(email) OVER w AS p_email, gender, lag(gender) OVER w AS p_gender,
         row_number() OVER w AS n
  FROM person_history WINDOW w AS (PARTITION BY id ORDER BY start_date, end_date, recordhash))
SELECT id, from_start_date, start_date AS to_start_date,
       list_filter([CASE WHEN first_name IS DISTINCT FROM p_first_name THEN 'first_name' END,
                    CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END,
                    CASE WHEN gender IS DISTINCT FROM p_gender THEN 'gender' END], lambda x: x IS NOT NULL) AS changed
FROM o WHERE n > 1
"""

PERSON_INTEGRITY_SQL = """
WITH h AS (SELECT *, row_number() OVER () AS rid FROM person_history),
ne AS (SELECT * FROM h WHERE end_date >= start_date),
per_id AS (
  SELECT id, count(*) AS n_versions,
         count(*) FILTER (WHERE end_date = DATE '9999-12-31') AS n_open,
         bool_or((activeflag = 1) <> (end_date = DATE '9999-12-31')) AS flag_bad,
         bool_or(end_date < start_date) AS has_empty
  FROM h GROUP BY id),
overlapping AS (
  SELECT DISTINCT a.id FROM ne a JOIN ne b ON a.id = b.id AND a.rid < b.rid
  WHERE a.start_date <= b.end_date AND b.start_date <= a.end_date),
ordered AS (SELECT id, start_date, lag(end_date) OVER (PARTITION BY id ORDER BY start_date, end_date) AS prev_end FROM ne),
gaps AS (SELECT DISTINCT id FROM ordered WHERE start_date > prev_end + INTERVAL 1 DAY),
problems AS (
  SELECT id, 'multiple_open' AS problem FROM per_id WHERE n_open >= 2
  UNION ALL SELECT id, 'no_open' FROM per_id WHERE n_open = 0
  UNION ALL SELECT id, 'flag_mismatch' FROM per_id WHERE flag_bad
  UNION ALL SELECT id, 'empty_interval' FROM per_id WHERE has_empty
  UNION ALL SELECT id, 'overlap' FROM overlapping
  UNION ALL SELECT id, 'gap' FROM gaps)
SELECT p.id, p.problem, i.n_versions FROM problems p JOIN per_id i ON i.id IS NOT DISTINCT FROM p.id
"""

NOTES_PERSON_AS_OF_SQL = """
WITH n AS (SELECT DISTINCT note_id, person_id, created_at FROM notes WHERE person_id IS NOT NULL),
c AS (
  SELECT n.note_id, h.start_date, h.end_date, h.first_name, h.email, h.gender, h.recordhash
  FROM n JOIN person_history h ON h.id = n.person_id
   AND h.start_date <= CAST(n.created_at AS DATE) AND CAST(n.created_at AS DATE) <= h.end_date),
best AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY start_date DESC,
         recordhash NULLS FIRST, end_date, first_name NULLS FIRST, email NULLS FIRST, gender NULLS FIRST) = 1)
SELECT n.note_id, n.person_id, n.created_at, b.start_date AS version_start_date, b.first_name, b.email, b.gender
FROM n LEFT JOIN best b USING (note_id)
"""
