"""DuckDB SQL stating what the quality and manifest jobs return (tests only)."""

_KINDS = [
    ("policy_rows", "policyID", ["policyID", "statecode", "county", "eq_site_limit", "hu_site_limit", "tiv_2012",
                                 "construction", "line"], r"^insurance_\d{4}-\d{2}-\d{2}\.csv$"),
    ("person_rows", "id", ["id", "first_name", "email", "gender"], r"^personal_\d{4}-\d{2}-\d{2}\.csv$"),
]


def _struct(cols, prefix=""):
    return "struct_pack(" + ", ".join(f"{c} := {prefix}{c}" for c in cols) + ")"


SOURCE_DUPLICATE_KEYS_SQL = " UNION ALL ".join(f"""
SELECT file_name, {key} AS key, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM (SELECT file_name, {key}, count(*) AS n FROM {t} GROUP BY file_name, {", ".join(cols)})
GROUP BY file_name, {key} HAVING sum(n) > 1""" for t, key, cols, _ in _KINDS)

SOURCE_ROW_VALIDATION_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT x.file_name, x.row_id,
         CASE WHEN x.{key} IS NULL THEN 'null_key'
              WHEN EXISTS (SELECT 1 FROM {t} o WHERE o.file_name = x.file_name AND o.{key} = x.{key}
                           AND {_struct(cols, 'o.')} IS DISTINCT FROM {_struct(cols, 'x.')}) THEN 'conflicting_key'
              WHEN EXISTS (SELECT 1 FROM {t} o WHERE o.file_name = x.file_name AND o.row_id < x.row_id
                           AND {_struct(cols, 'o.')} IS NOT DISTINCT FROM {_struct(cols, 'x.')}) THEN 'repeated_row'
         END AS reason
  FROM {t} x) WHERE reason IS NOT NULL""" for t, key, cols, _ in _KINDS)


def _summary(t, key, cols, pattern):
    vals = [c for c in cols if c != key]
    return f"""
SELECT * FROM (
WITH files AS (SELECT DISTINCT file_name FROM {t} WHERE regexp_matches(file_name, '{pattern}')),
pairs AS (SELECT file_name, lag(file_name) OVER (ORDER BY file_name) AS previous_file FROM files),
states AS (SELECT file_name, {key} AS k, count(DISTINCT {_struct(vals)}) > 1 AS amb, min({_struct(vals)}) AS v
           FROM {t} WHERE file_name IN (SELECT file_name FROM files) GROUP BY file_name, {key}),
cur AS (SELECT p.file_name, p.previous_file, s.k, s.amb, s.v FROM pairs p JOIN states s ON s.file_name = p.file_name
         WHERE p.previous_file IS NOT NULL),
prv AS (SELECT p.file_name, p.previous_file, s.k, s.amb, s.v FROM pairs p JOIN states s ON s.file_name = p.previous_file
         WHERE p.previous_file IS NOT NULL),
cur_prev AS (
  SELECT coalesce(c.file_name, o.file_name) AS file_name, coalesce(c.previous_file, o.previous_file) AS previous_file,
         c.amb AS c_amb, c.v AS c_v, o.amb AS p_amb, o.v AS p_v,
         c.file_name IS NOT NULL AS in_cur, o.file_name IS NOT NULL AS in_prev
  FROM cur c FULL JOIN prv o ON c.file_name = o.file_name AND c.k IS NOT DISTINCT FROM o.k)
SELECT file_name, previous_file,
       count(*) FILTER (WHERE NOT coalesce(c_amb, FALSE) AND NOT coalesce(p_amb, FALSE) AND in_cur AND NOT in_prev) AS n_new,
       count(*) FILTER (WHERE NOT coalesce(c_amb, FALSE) AND NOT coalesce(p_amb, FALSE) AND in_cur AND in_prev
                        AND c_v IS DISTINCT FROM p_v) AS n_changed,
       count(*) FILTER (WHERE NOT coalesce(c_amb, FALSE) AND NOT coalesce(p_amb, FALSE) AND in_cur AND in_prev
                        AND c_v IS NOT DISTINCT FROM p_v) AS n_same,
       count(*) FILTER (WHERE NOT coalesce(c_amb, FALSE) AND NOT coalesce(p_amb, FALSE) AND NOT in_cur AND in_prev) AS n_missing,
       count(*) FILTER (WHERE coalesce(c_amb, FALSE) OR coalesce(p_amb, FALSE)) AS n_ambiguous
FROM cur_prev GROUP BY file_name, previous_file)"""


MANIFEST_ROUTING_SQL = """
WITH specs AS (
  SELECT * FROM load_manifest QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY file_id) = 1),
a AS (SELECT arrival_id, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM file_arrivals)
SELECT a.arrival_id, a.file_name, s.file_id, s.scd_type, s.schema || '.' || s.target_table AS target,
       CASE WHEN s.file_id IS NULL THEN []::VARCHAR[] ELSE
         list_filter(list_transform(string_split(coalesce(s.primary_key, ''), ','), lambda x: trim(x)), lambda x: x <> '') END AS key_columns,
       CASE WHEN s.file_id IS NULL THEN []::VARCHAR[] ELSE
         list_filter(list_transform(string_split(coalesce(s.partition_column, ''), ','), lambda x: trim(x)), lambda x: x <> '') END AS partition_columns,
       CASE WHEN s.file_id IS NULL THEN NULL ELSE coalesce(s.delimiter, ',') END AS delimiter,
       CASE WHEN s.file_id IS NULL THEN 'unlisted' ELSE 'routed' END AS status
FROM a LEFT JOIN specs s USING (file_name)
"""

MANIFEST_VALIDATION_SQL = """
WITH m AS (
  SELECT *, min(file_id) OVER (PARTITION BY file_name) AS first_id,
         list_filter(list_transform(string_split(coalesce(primary_key, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS keys,
         list_filter(list_transform(string_split(coalesce(partition_column, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS parts,
         list_concat(string_split(coalesce(primary_key, ''), ','), string_split(coalesce(partition_column, ''), ',')) AS items
  FROM load_manifest)
SELECT file_id, file_name, 'invalid_scd_type' AS problem FROM m WHERE scd_type IS NULL OR scd_type NOT IN (1, 2)
UNION ALL SELECT file_id, file_name, 'shadowed' FROM m WHERE file_id > first_id
UNION ALL SELECT file_id, file_name, 'padded_list' FROM m
  WHERE len(list_filter(items, lambda x: x <> trim(x) AND trim(x) <> '')) > 0
UNION ALL SELECT file_id, file_name, 'empty_key' FROM m WHERE len(keys) = 0
UNION ALL SELECT file_id, file_name, 'key_is_partition' FROM m WHERE len(list_intersect(keys, parts)) > 0
"""

ARRIVAL_ORDER_SQL = """
WITH specs AS (
  SELECT * FROM load_manifest QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY file_id) = 1),
a AS (
  SELECT f.arrival_id, regexp_extract(f.path, '([^/]*)$', 1) AS file_name, f.arrived_at, f.business_date,
         s.schema || '.' || s.target_table AS target
  FROM file_arrivals f LEFT JOIN specs s ON s.file_name = regexp_extract(f.path, '([^/]*)$', 1))
SELECT x.arrival_id, x.file_name, x.target,
       CASE WHEN EXISTS (SELECT 1 FROM a y WHERE y.file_name = x.file_name
                         AND (y.arrived_at, y.arrival_id) < (x.arrived_at, x.arrival_id)) THEN 'redelivery'
            WHEN x.target IS NOT NULL AND EXISTS (SELECT 1 FROM a y WHERE y.target = x.target
                         AND (y.arrived_at, y.arrival_id) < (x.arrived_at, x.arrival_id)
                         AND y.business_date > x.business_date) THEN 'out_of_order'
            WHEN CAST(x.arrived_at AS DATE) > x.business_date THEN 'late'
            ELSE 'in_order' END AS status
FROM a x
"""


SNAPSHOT_CHANGE_SUMMARY_SQL = " UNION ALL ".join(_summary(*k) for k in _KINDS)
