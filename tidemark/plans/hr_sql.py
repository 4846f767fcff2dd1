"""Reference SQL for the HR jobs, written for DuckDB over the stored tables
(each registered as a view under its table name).

Each statement states what a job in :mod:`tidemark.plans.hr` returns, in
plain set-based SQL and independently of the Spark code, so tests can compare
the two.  Jobs whose result is not a fixed function of the tables (the
approximate ones) have no statement here.
"""

# Extracts 12 and 13 cleaned together: NULL keys dropped, exact repeats
# collapsed, a key with several distinct rows in either left out of both.
_PAIR = """
WITH r AS (
  SELECT * EXCLUDE (extracted_at) FROM employee_extracts
  WHERE extract_id IN (12, 13) AND emp_id IS NOT NULL
), d AS (SELECT DISTINCT * FROM r),
bad AS (SELECT DISTINCT emp_id FROM d GROUP BY extract_id, emp_id HAVING count(*) > 1),
a AS (SELECT * EXCLUDE (extract_id) FROM d WHERE extract_id = 12 AND emp_id NOT IN (SELECT emp_id FROM bad)),
b AS (SELECT * EXCLUDE (extract_id) FROM d WHERE extract_id = 13 AND emp_id NOT IN (SELECT emp_id FROM bad))
"""

_DIFFERS = """(a.fname IS DISTINCT FROM b.fname OR a.lname IS DISTINCT FROM b.lname
  OR a.salary IS DISTINCT FROM b.salary OR a.dept_id IS DISTINCT FROM b.dept_id)"""

SCD1_MERGE_SQL = _PAIR + f"""
SELECT b.emp_id,
  CASE WHEN a.emp_id IS NULL OR {_DIFFERS} THEN b.fname ELSE a.fname END AS fname,
  CASE WHEN a.emp_id IS NULL OR {_DIFFERS} THEN b.lname ELSE a.lname END AS lname,
  CASE WHEN a.emp_id IS NULL OR {_DIFFERS} THEN b.email ELSE a.email END AS email,
  CASE WHEN a.emp_id IS NULL OR {_DIFFERS} THEN b.salary ELSE a.salary END AS salary,
  CASE WHEN a.emp_id IS NULL OR {_DIFFERS} THEN b.dept_id ELSE a.dept_id END AS dept_id,
  CASE WHEN a.emp_id IS NULL OR {_DIFFERS} THEN b.manager_id ELSE a.manager_id END AS manager_id,
  CASE WHEN a.emp_id IS NULL OR {_DIFFERS} THEN b.title ELSE a.title END AS title,
  CASE WHEN a.emp_id IS NULL OR {_DIFFERS} THEN b.hire_date ELSE a.hire_date END AS hire_date,
  CASE WHEN a.emp_id IS NULL OR {_DIFFERS} THEN b.row_updated_at ELSE a.row_updated_at END AS row_updated_at,
  CASE WHEN a.emp_id IS NULL OR {_DIFFERS} THEN b.notes ELSE a.notes END AS notes
FROM b LEFT JOIN a ON a.emp_id = b.emp_id
"""

SCD1_UPDATE_SQL = _PAIR + f"SELECT b.* FROM b JOIN a ON a.emp_id = b.emp_id WHERE {_DIFFERS}"

SCD1_INSERT_SQL = _PAIR + "SELECT b.* FROM b WHERE b.emp_id NOT IN (SELECT emp_id FROM a)"

SCD1_DELETE_SQL = _PAIR + "SELECT a.* FROM a WHERE a.emp_id NOT IN (SELECT emp_id FROM b)"

CHANGED_ROWS_SQL = _PAIR + f"""
SELECT b.emp_id, list_filter([
  CASE WHEN a.fname IS DISTINCT FROM b.fname THEN 'fname' END,
  CASE WHEN a.lname IS DISTINCT FROM b.lname THEN 'lname' END,
  CASE WHEN a.salary IS DISTINCT FROM b.salary THEN 'salary' END,
  CASE WHEN a.dept_id IS DISTINCT FROM b.dept_id THEN 'dept_id' END], lambda x: x IS NOT NULL) AS changed
FROM b JOIN a ON a.emp_id = b.emp_id WHERE {_DIFFERS}
"""

CHANGED_ROWS_SQL_NULLS_SQL = _PAIR + """
, c AS (
  SELECT b.emp_id, list_filter([
    CASE WHEN a.fname <> b.fname THEN 'fname' END,
    CASE WHEN a.lname <> b.lname THEN 'lname' END,
    CASE WHEN a.salary <> b.salary THEN 'salary' END,
    CASE WHEN a.dept_id <> b.dept_id THEN 'dept_id' END], lambda x: x IS NOT NULL) AS changed
  FROM b JOIN a ON a.emp_id = b.emp_id)
SELECT * FROM c WHERE len(changed) > 0
"""

SNAPSHOT_DIFF_SQL = _PAIR + f"""
, t AS (SELECT min(extracted_at) AS ts FROM employee_extracts WHERE extract_id = 13)
SELECT b.*, 'insert' AS _change_type, 13::BIGINT AS _commit_version, (SELECT ts FROM t) AS _commit_timestamp
  FROM b WHERE b.emp_id NOT IN (SELECT emp_id FROM a)
UNION ALL
SELECT a.*, 'delete', 13::BIGINT, (SELECT ts FROM t) FROM a WHERE a.emp_id NOT IN (SELECT emp_id FROM b)
UNION ALL
SELECT a.*, 'update_preimage', 13::BIGINT, (SELECT ts FROM t) FROM a JOIN b ON a.emp_id = b.emp_id WHERE {_DIFFERS}
UNION ALL
SELECT b.*, 'update_postimage', 13::BIGINT, (SELECT ts FROM t) FROM a JOIN b ON a.emp_id = b.emp_id WHERE {_DIFFERS}
"""

# A first snapshot (extract 1) cleaned: NULL keys dropped, repeats collapsed,
# conflicting keys left out.
_FIRST = """
WITH d AS (SELECT DISTINCT * EXCLUDE (extract_id, extracted_at) FROM employee_extracts
           WHERE extract_id = 1 AND emp_id IS NOT NULL),
e AS (SELECT * FROM d WHERE emp_id IN (SELECT emp_id FROM d GROUP BY emp_id HAVING count(*) = 1))
"""

SCD1_INITIAL_LOAD_SQL = _FIRST + "SELECT * FROM e"

SCD2_INITIAL_LOAD_SQL = _FIRST + """
SELECT emp_id, fname, lname, salary, dept_id,
  (SELECT min(extracted_at) FROM employee_extracts WHERE extract_id = 1) AS start_date,
  NULL::TIMESTAMP AS end_date, TRUE AS is_current
FROM e
"""

KEY_VIOLATIONS_SQL = """
SELECT extract_id, emp_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT extract_id, emp_id, count(*) AS n FROM employee_extracts
      GROUP BY extract_id, extracted_at, emp_id, fname, lname, email, salary, dept_id,
               manager_id, title, hire_date, row_updated_at, notes)
GROUP BY extract_id, emp_id
HAVING emp_id IS NULL OR sum(n) > 1
"""

EXTRACT_VALIDATION_SQL = """
WITH g AS (
  SELECT extract_id, emp_id, count(*) AS n FROM employee_extracts
  GROUP BY extract_id, extracted_at, emp_id, fname, lname, email, salary, dept_id,
           manager_id, title, hire_date, row_updated_at, notes),
k AS (SELECT extract_id, emp_id, sum(n) AS rows, count(*) AS d FROM g GROUP BY extract_id, emp_id),
p AS (
  SELECT extract_id, sum(rows) AS rows,
    coalesce(sum(rows) FILTER (WHERE emp_id IS NULL), 0) AS null_key_rows,
    count(*) FILTER (WHERE emp_id IS NOT NULL) AS distinct_keys,
    coalesce(sum(rows - d) FILTER (WHERE emp_id IS NOT NULL), 0) AS repeated_rows,
    count(*) FILTER (WHERE emp_id IS NOT NULL AND d > 1) AS conflicting_keys
  FROM k GROUP BY extract_id)
SELECT coalesce(r.extract_id, p.extract_id)::BIGINT AS extract_id, r.status,
  coalesce(p.rows, 0)::BIGINT AS rows, coalesce(p.null_key_rows, 0)::BIGINT AS null_key_rows,
  coalesce(p.distinct_keys, 0)::BIGINT AS distinct_keys, coalesce(p.repeated_rows, 0)::BIGINT AS repeated_rows,
  coalesce(p.conflicting_keys, 0)::BIGINT AS conflicting_keys, coalesce(r.status = 'succeeded', FALSE) AS usable
FROM extract_runs r FULL OUTER JOIN p ON r.extract_id = p.extract_id
"""

QUARANTINE_BAD_ROWS_SQL = """
WITH d AS (
  SELECT extract_id, emp_id FROM (SELECT DISTINCT * FROM employee_extracts WHERE emp_id IS NOT NULL)
  GROUP BY extract_id, emp_id HAVING count(*) > 1)
SELECT e.*, CASE
    WHEN r.status IS NULL OR r.status <> 'succeeded' THEN 'failed_extract'
    WHEN e.emp_id IS NULL THEN 'null_key'
    ELSE 'conflicting_key' END AS reason
FROM employee_extracts e
LEFT JOIN extract_runs r ON r.extract_id = e.extract_id
LEFT JOIN d ON d.extract_id = e.extract_id AND d.emp_id = e.emp_id
WHERE r.status IS NULL OR r.status <> 'succeeded' OR e.emp_id IS NULL OR d.emp_id IS NOT NULL
"""

UPDATE_WHERE_SQL = """
SELECT emp_id, fname, lname, email, salary,
  CASE WHEN dept_id = 2070 THEN 2080 ELSE dept_id END::BIGINT AS dept_id,
  manager_id, title, hire_date, row_updated_at, notes
FROM employee_extracts WHERE extract_id = 13
"""

DELETE_WHERE_SQL = """
SELECT * EXCLUDE (extract_id, extracted_at) FROM employee_extracts
WHERE extract_id = 13 AND (salary IS NULL OR salary >= 40000)
"""

# The change log with redeliveries collapsed (earliest landing kept).
_LOG = """
WITH log AS (SELECT * EXCLUDE (_ingested_at), min(_ingested_at) AS _ingested_at FROM employee_changes GROUP BY ALL)
"""

TYPED_LOAD_SQL = "SELECT * FROM employee_changes"

TABLE_SCAN_SQL = "SELECT * FROM legacy_history"

SCD2_CURRENT_ROWS_SQL = "SELECT * FROM legacy_history WHERE is_current"

HISTORY_AS_OF_SQL = """
SELECT * FROM legacy_history
WHERE start_date <= TIMESTAMP '2021-07-01 00:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2021-07-01 00:00:00' < end_date)
"""

FEED_INGEST_SQL = _LOG + "SELECT * FROM log"

FEED_VERSION_RANGE_SQL = _LOG + "SELECT * EXCLUDE (_ingested_at) FROM log WHERE _commit_version BETWEEN 40 AND 49"

FEED_LATEST_SQL = _LOG + """
SELECT * EXCLUDE (_ingested_at) FROM log WHERE _commit_version = (SELECT max(_commit_version) FROM log)
"""

FEED_WITHOUT_PREIMAGES_SQL = _LOG + "SELECT * EXCLUDE (_ingested_at) FROM log WHERE _change_type <> 'update_preimage'"

FEED_BY_TYPE_SQL = _LOG + "SELECT * EXCLUDE (_ingested_at) FROM log WHERE _change_type IN ('insert', 'delete')"

CHANGE_SUMMARY_SQL = _LOG + """
SELECT _commit_version, _commit_timestamp,
  count(*) FILTER (WHERE _change_type = 'insert')::BIGINT AS inserts,
  count(*) FILTER (WHERE _change_type = 'delete')::BIGINT AS deletes,
  count(*) FILTER (WHERE _change_type = 'update_postimage')::BIGINT AS updates,
  count(*)::BIGINT AS rows, count(DISTINCT emp_id)::BIGINT AS keys
FROM log GROUP BY _commit_version, _commit_timestamp
"""

LATE_CHANGE_DETECTION_SQL = """
SELECT c.emp_id, c._change_type, c._commit_version, c._ingested_at,
  (SELECT max(o._commit_version) FROM employee_changes o WHERE o._ingested_at < c._ingested_at) AS overtaken_by
FROM employee_changes c
WHERE EXISTS (SELECT 1 FROM employee_changes o
              WHERE o._commit_version > c._commit_version AND o._ingested_at < c._ingested_at)
"""

# Update pairs of the clean log: one row per key and version holding both
# images (the greater image when a redelivered image disagrees).
_PAIRS = _LOG + """
, img AS (
  SELECT emp_id, _commit_version, max(_commit_timestamp) AS ts,
    arg_max({'fname': fname, 'lname': lname, 'email': email, 'salary': salary, 'dept_id': dept_id,
              'manager_id': manager_id, 'title': title, 'hire_date': hire_date, 'notes': notes}, {'fname_n': fname IS NOT NULL, 'fname': fname, 'lname_n': lname IS NOT NULL, 'lname': lname, 'email_n': email IS NOT NULL, 'email': email, 'salary_n': salary IS NOT NULL, 'salary': salary, 'dept_id_n': dept_id IS NOT NULL, 'dept_id': dept_id, 'manager_id_n': manager_id IS NOT NULL, 'manager_id': manager_id, 'title_n': title IS NOT NULL, 'title': title, 'hire_date_n': hire_date IS NOT NULL, 'hire_date': hire_date, 'notes_n': notes IS NOT NULL, 'notes': notes}) FILTER (WHERE _change_type = 'update_preimage') AS pre,
    arg_max({'fname': fname, 'lname': lname, 'email': email, 'salary': salary, 'dept_id': dept_id,
              'manager_id': manager_id, 'title': title, 'hire_date': hire_date, 'notes': notes}, {'fname_n': fname IS NOT NULL, 'fname': fname, 'lname_n': lname IS NOT NULL, 'lname': lname, 'email_n': email IS NOT NULL, 'email': email, 'salary_n': salary IS NOT NULL, 'salary': salary, 'dept_id_n': dept_id IS NOT NULL, 'dept_id': dept_id, 'manager_id_n': manager_id IS NOT NULL, 'manager_id': manager_id, 'title_n': title IS NOT NULL, 'title': title, 'hire_date_n': hire_date IS NOT NULL, 'hire_date': hire_date, 'notes_n': notes IS NOT NULL, 'notes': notes}) FILTER (WHERE _change_type = 'update_postimage') AS post
  FROM log WHERE _change_type IN ('update_preimage', 'update_postimage')
  GROUP BY emp_id, _commit_version)
"""

AUDIT_TRAIL_SQL = _PAIRS + """
, cols AS (SELECT unnest(['fname', 'lname', 'email', 'salary', 'dept_id', 'manager_id', 'title', 'hire_date', 'notes']) AS c)
SELECT emp_id, _commit_version, ts AS changed_at, c AS column_name,
  CASE c WHEN 'fname' THEN pre.fname WHEN 'lname' THEN pre.lname WHEN 'email' THEN pre.email
         WHEN 'salary' THEN pre.salary::VARCHAR WHEN 'dept_id' THEN pre.dept_id::VARCHAR
         WHEN 'manager_id' THEN pre.manager_id::VARCHAR WHEN 'title' THEN pre.title
         WHEN 'hire_date' THEN strftime(pre.hire_date, '%Y-%m-%d') ELSE pre.notes END AS old_value,
  CASE c WHEN 'fname' THEN post.fname WHEN 'lname' THEN post.lname WHEN 'email' THEN post.email
         WHEN 'salary' THEN post.salary::VARCHAR WHEN 'dept_id' THEN post.dept_id::VARCHAR
         WHEN 'manager_id' THEN post.manager_id::VARCHAR WHEN 'title' THEN post.title
         WHEN 'hire_date' THEN strftime(post.hire_date, '%Y-%m-%d') ELSE post.notes END AS new_value
FROM img, cols
WHERE pre IS NOT NULL AND post IS NOT NULL AND (
  CASE c WHEN 'fname' THEN pre.fname IS DISTINCT FROM post.fname
         WHEN 'lname' THEN pre.lname IS DISTINCT FROM post.lname
         WHEN 'email' THEN pre.email IS DISTINCT FROM post.email
         WHEN 'salary' THEN pre.salary IS DISTINCT FROM post.salary
         WHEN 'dept_id' THEN pre.dept_id IS DISTINCT FROM post.dept_id
         WHEN 'manager_id' THEN pre.manager_id IS DISTINCT FROM post.manager_id
         WHEN 'title' THEN pre.title IS DISTINCT FROM post.title
         WHEN 'hire_date' THEN pre.hire_date IS DISTINCT FROM post.hire_date
         ELSE pre.notes IS DISTINCT FROM post.notes END)
"""

# Per key and version: the event the version carries for the key.
_EVENTS = _PAIRS + """
, ev AS (
  SELECT emp_id, _commit_version AS v, max(_commit_timestamp) AS ts,
    arg_max({'fname': fname, 'lname': lname, 'salary': salary, 'dept_id': dept_id}, {'fname_n': fname IS NOT NULL, 'fname': fname, 'lname_n': lname IS NOT NULL, 'lname': lname, 'salary_n': salary IS NOT NULL, 'salary': salary, 'dept_id_n': dept_id IS NOT NULL, 'dept_id': dept_id}) FILTER (WHERE _change_type = 'insert') AS ins,
    coalesce(bool_or(_change_type = 'delete'), FALSE) AS del,
    arg_max({'fname': fname, 'lname': lname, 'salary': salary, 'dept_id': dept_id}, {'fname_n': fname IS NOT NULL, 'fname': fname, 'lname_n': lname IS NOT NULL, 'lname': lname, 'salary_n': salary IS NOT NULL, 'salary': salary, 'dept_id_n': dept_id IS NOT NULL, 'dept_id': dept_id}) FILTER (WHERE _change_type = 'update_preimage') AS pre,
    arg_max({'fname': fname, 'lname': lname, 'salary': salary, 'dept_id': dept_id}, {'fname_n': fname IS NOT NULL, 'fname': fname, 'lname_n': lname IS NOT NULL, 'lname': lname, 'salary_n': salary IS NOT NULL, 'salary': salary, 'dept_id_n': dept_id IS NOT NULL, 'dept_id': dept_id}) FILTER (WHERE _change_type = 'update_postimage') AS post
  FROM log GROUP BY emp_id, _commit_version),
ev2 AS (
  SELECT *, (post IS NOT NULL AND (pre IS NULL OR pre.fname IS DISTINCT FROM post.fname
     OR pre.lname IS DISTINCT FROM post.lname OR pre.salary IS DISTINCT FROM post.salary
     OR pre.dept_id IS DISTINCT FROM post.dept_id)) AS counted
  FROM ev)
"""

SCD2_REBUILD_SQL = _EVENTS + """
, b AS (
  SELECT emp_id, v, ts, CASE WHEN counted THEN post WHEN ins IS NOT NULL THEN ins END AS img,
    lead(ts) OVER (PARTITION BY emp_id ORDER BY v) AS nxt
  FROM ev2 WHERE counted OR ins IS NOT NULL OR del)
SELECT emp_id, img.fname AS fname, img.lname AS lname, img.salary AS salary, img.dept_id AS dept_id,
  ts AS start_date, nxt AS end_date, nxt IS NULL AS is_current
FROM b WHERE img IS NOT NULL
"""

# ---- the sync over all usable extracts, stated without iteration ------------
#
# Per key, the usable extracts it appears in form runs of consecutive
# extracts.  Before a run the key is absent.  In a run, the first extract
# where the key has one distinct row inserts it; a later such extract
# updates it when a tracked column differs from the previous one (which is
# what the current table holds).  Extracts where the key is conflicting
# change nothing.  The extract after a run deletes the key if the run
# inserted it.  The current row is always the image of the latest insert
# or update.
_VALUES = ["fname", "lname", "email", "salary", "dept_id", "manager_id", "title", "hire_date", "row_updated_at", "notes"]
_V = ", ".join(_VALUES)
_PREV = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in _VALUES)
_LAST = ", ".join(f"last({c} ORDER BY seq) AS {c}" for c in _VALUES)

_SYNC = f"""
WITH ok AS (SELECT extract_id FROM extract_runs WHERE status = 'succeeded'),
att AS (SELECT e.extract_id, min(e.extracted_at) AS ts FROM employee_extracts e JOIN ok USING (extract_id) GROUP BY 1),
seqs AS (SELECT extract_id, ts, row_number() OVER (ORDER BY extract_id) AS seq FROM att),
nmax AS (SELECT max(seq) AS n FROM seqs),
d AS (SELECT DISTINCT e.* EXCLUDE (extracted_at) FROM employee_extracts e JOIN ok USING (extract_id)
      WHERE emp_id IS NOT NULL),
k AS (SELECT extract_id, emp_id, count(*) AS c FROM d GROUP BY ALL),
obs AS (SELECT s.seq, k.emp_id, k.c > 1 AS conflict, r.* EXCLUDE (extract_id, emp_id)
        FROM k JOIN seqs s USING (extract_id)
        LEFT JOIN d r ON r.extract_id = k.extract_id AND r.emp_id = k.emp_id AND k.c = 1),
g0 AS (SELECT *, lag(seq) OVER (PARTITION BY emp_id ORDER BY seq) AS lag_seq FROM obs),
g AS (SELECT *, sum(CASE WHEN lag_seq IS NULL OR seq - lag_seq > 1 THEN 1 ELSE 0 END)
               OVER (PARTITION BY emp_id ORDER BY seq) AS run FROM g0),
runs AS (SELECT emp_id, run, max(seq) AS last_seq FROM g GROUP BY emp_id, run),
cl AS (SELECT emp_id, run, seq, {_V},
         lag(seq) OVER w AS pseq, lag(fname) OVER w AS pf, lag(lname) OVER w AS pl,
         lag(salary) OVER w AS ps, lag(dept_id) OVER w AS pd
       FROM g WHERE NOT conflict WINDOW w AS (PARTITION BY emp_id, run ORDER BY seq)),
ch0 AS (SELECT *, CASE WHEN pseq IS NULL THEN 'insert'
                  WHEN pf IS DISTINCT FROM fname OR pl IS DISTINCT FROM lname OR ps IS DISTINCT FROM salary
                    OR pd IS DISTINCT FROM dept_id THEN 'update' END AS kind FROM cl),
ch AS (SELECT emp_id, run, seq, kind, {_V}, {_PREV}, lead(seq) OVER w AS next_seq
       FROM ch0 WHERE kind IS NOT NULL WINDOW w AS (PARTITION BY emp_id, run ORDER BY seq)),
lastimg AS (SELECT emp_id, run, max(seq) AS seq, {_LAST} FROM ch GROUP BY emp_id, run),
dels AS (SELECT l.*, r.last_seq + 1 AS del_seq FROM lastimg l JOIN runs r USING (emp_id, run), nmax
         WHERE r.last_seq < nmax.n)
"""

SYNC_CHANGE_FEED_SQL = _SYNC + f"""
SELECT emp_id, {_V}, 'insert' AS _change_type, s.extract_id AS _commit_version, s.ts AS _commit_timestamp
  FROM ch JOIN seqs s USING (seq) WHERE kind = 'insert'
UNION ALL
SELECT emp_id, {", ".join("p_" + c for c in _VALUES)}, 'update_preimage', s.extract_id, s.ts
  FROM ch JOIN seqs s USING (seq) WHERE kind = 'update'
UNION ALL
SELECT emp_id, {_V}, 'update_postimage', s.extract_id, s.ts FROM ch JOIN seqs s USING (seq) WHERE kind = 'update'
UNION ALL
SELECT emp_id, {_V}, 'delete', s.extract_id, s.ts FROM dels JOIN seqs s ON s.seq = dels.del_seq
"""

INCREMENTAL_SYNC_SQL = _SYNC + f"""
SELECT emp_id, {_V} FROM lastimg JOIN runs r USING (emp_id, run), nmax WHERE r.last_seq = nmax.n
"""

SYNC_HISTORY_SQL = _SYNC + """
SELECT ch.emp_id, ch.fname, ch.lname, ch.salary, ch.dept_id, s.ts AS start_date,
  coalesce(sn.ts, sd.ts) AS end_date, coalesce(sn.ts, sd.ts) IS NULL AS is_current
FROM ch JOIN seqs s ON s.seq = ch.seq
LEFT JOIN seqs sn ON sn.seq = ch.next_seq
LEFT JOIN dels ON dels.emp_id = ch.emp_id AND dels.run = ch.run AND ch.next_seq IS NULL
LEFT JOIN seqs sd ON sd.seq = dels.del_seq
"""

INITIAL_MIGRATION_SQL = _FIRST + "SELECT * FROM e"

# ---- the change log: per-key stories ----------------------------------------

_NINE = ["fname", "lname", "email", "salary", "dept_id", "manager_id", "title", "hire_date", "notes"]
_ORD = """CASE _change_type WHEN 'update_preimage' THEN 0 WHEN 'delete' THEN 1 WHEN 'insert' THEN 2 ELSE 3 END"""


def _distinct(a: str, b: str, cols) -> str:
    return "(" + " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in cols) + ")"


NET_CHANGES_SQL = _LOG + f"""
, o AS (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY _commit_version, {_ORD}, fname ASC NULLS FIRST, lname ASC NULLS FIRST, email ASC NULLS FIRST, salary ASC NULLS FIRST, dept_id ASC NULLS FIRST, manager_id ASC NULLS FIRST, title ASC NULLS FIRST, hire_date ASC NULLS FIRST, notes ASC NULLS FIRST) AS rf,
              row_number() OVER (PARTITION BY emp_id ORDER BY _commit_version DESC, {_ORD} DESC, fname DESC NULLS LAST, lname DESC NULLS LAST, email DESC NULLS LAST, salary DESC NULLS LAST, dept_id DESC NULLS LAST, manager_id DESC NULLS LAST, title DESC NULLS LAST, hire_date DESC NULLS LAST, notes DESC NULLS LAST) AS rl FROM log),
f AS (SELECT * FROM o WHERE rf = 1), l AS (SELECT * FROM o WHERE rl = 1),
j AS (SELECT f.emp_id, f._change_type <> 'insert' AS before, l._change_type IN ('insert', 'update_postimage') AS after,
        {_distinct('f', 'l', ['fname', 'lname', 'salary', 'dept_id'])} AS differs,
        {", ".join(f"f.{c} AS b_{c}" for c in _NINE)}, {", ".join(f"l.{c} AS a_{c}" for c in _NINE)}
      FROM f JOIN l USING (emp_id))
SELECT emp_id, {", ".join(f"CASE WHEN before AND NOT after THEN b_{c} ELSE a_{c} END AS {c}" for c in _NINE)},
  CASE WHEN NOT before AND after THEN 'insert' WHEN before AND NOT after THEN 'delete' ELSE 'update' END AS net_change
FROM j WHERE (NOT before AND after) OR (before AND NOT after) OR (before AND after AND differs)
"""

_IMG9 = "{" + ", ".join(f"'{c}': {c}" for c in _NINE) + "}"
# Sort key of an image: a NULL field sorts below any value, so the greatest
# image is the one Spark's struct ordering picks.
_KEY9 = "{" + ", ".join(f"'{c}_n': {c} IS NOT NULL, '{c}': {c}" for c in _NINE) + "}"

FEED_CONSISTENCY_CHECK_SQL = _LOG + f"""
, ev AS (
  SELECT emp_id, _commit_version AS v, count(*) > count(DISTINCT _change_type) AS conflicting,
    arg_max({_IMG9}, {_KEY9}) FILTER (WHERE _change_type = 'update_preimage') AS pre,
    arg_max({_IMG9}, {_KEY9}) FILTER (WHERE _change_type = 'update_postimage') AS post,
    arg_max({_IMG9}, {_KEY9}) FILTER (WHERE _change_type = 'insert') AS ins,
    arg_max({_IMG9}, {_KEY9}) FILTER (WHERE _change_type = 'delete') AS del
  FROM log GROUP BY emp_id, _commit_version),
st AS (
  SELECT *, CASE WHEN post IS NOT NULL THEN 'update_postimage' WHEN ins IS NOT NULL THEN 'insert'
                 WHEN del IS NOT NULL THEN 'delete' ELSE 'update_preimage' END AS last_type,
    coalesce(post, ins) AS live FROM ev),
w AS (
  SELECT *, lag(last_type) OVER (PARTITION BY emp_id ORDER BY v) AS prev_type,
    last_value(live IGNORE NULLS) OVER (PARTITION BY emp_id ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM st)
SELECT emp_id, v AS _commit_version, 'conflicting_rows' AS problem FROM w WHERE conflicting
UNION ALL SELECT emp_id, v, 'unpaired_preimage' FROM w WHERE pre IS NOT NULL AND post IS NULL
UNION ALL SELECT emp_id, v, 'unpaired_postimage' FROM w WHERE post IS NOT NULL AND pre IS NULL
UNION ALL SELECT emp_id, v, 'insert_while_live' FROM w
  WHERE prev_type IS NOT NULL AND ins IS NOT NULL AND prev_type IN ('insert', 'update_postimage')
UNION ALL SELECT emp_id, v, 'change_while_absent' FROM w
  WHERE prev_type IS NOT NULL AND (pre IS NOT NULL OR del IS NOT NULL) AND prev_type = 'delete'
UNION ALL SELECT emp_id, v, 'preimage_mismatch' FROM w
  WHERE prev_type IS NOT NULL AND prev IS NOT NULL AND (
    (pre IS NOT NULL AND {_distinct('pre', 'prev', _NINE)}) OR (del IS NOT NULL AND {_distinct('del', 'prev', _NINE)}))
"""

# ---- the retired system's history -------------------------------------------

LEGACY_HISTORY_CHECK_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM legacy_history GROUP BY ALL),
opens AS (SELECT emp_id, count(*) AS n FROM d WHERE end_date IS NULL GROUP BY emp_id),
p AS (
  SELECT emp_id, start_date, end_date, 'null_start' AS problem FROM d WHERE start_date IS NULL
  UNION ALL SELECT emp_id, start_date, end_date, 'end_before_start' FROM d WHERE end_date < start_date
  UNION ALL SELECT emp_id, start_date, end_date, 'flag_mismatch' FROM d
    WHERE (is_current AND end_date IS NOT NULL) OR (NOT is_current AND end_date IS NULL)
  UNION ALL SELECT d.emp_id, start_date, end_date, 'many_open' FROM d JOIN opens USING (emp_id)
    WHERE end_date IS NULL AND opens.n > 1
  UNION ALL SELECT r.emp_id, r.start_date, r.end_date, 'overlap' FROM d r
    WHERE r.start_date IS NOT NULL AND EXISTS (
      SELECT 1 FROM d o WHERE o.emp_id = r.emp_id AND o.start_date IS NOT NULL AND o.start_date <= r.start_date
        AND (o.end_date IS NULL OR o.end_date > r.start_date)
        AND (o.fname IS DISTINCT FROM r.fname OR o.lname IS DISTINCT FROM r.lname OR o.salary IS DISTINCT FROM r.salary
             OR o.dept_id IS DISTINCT FROM r.dept_id OR o.start_date IS DISTINCT FROM r.start_date
             OR o.end_date IS DISTINCT FROM r.end_date OR o.is_current IS DISTINCT FROM r.is_current))
  UNION ALL SELECT emp_id, start_date, end_date, 'repeated' FROM d WHERE copies > 1)
SELECT DISTINCT * FROM p
"""

LEGACY_RECONCILIATION_SQL = _FIRST.replace("WITH d AS", "WITH d AS").rstrip() + """,
l AS (SELECT DISTINCT emp_id, fname, lname, salary, dept_id, start_date, end_date, is_current FROM legacy_history
      WHERE end_date IS NULL),
lk AS (SELECT emp_id, count(*) AS n, any_value(fname) AS fname, any_value(lname) AS lname,
         any_value(salary) AS salary, any_value(dept_id) AS dept_id FROM l GROUP BY emp_id)
SELECT coalesce(lk.emp_id, e.emp_id) AS emp_id,
  CASE WHEN lk.n > 1 THEN 'many_open' WHEN e.emp_id IS NULL THEN 'only_legacy' WHEN lk.emp_id IS NULL THEN 'only_extract'
       ELSE 'mismatch' END AS problem
FROM lk FULL OUTER JOIN e ON lk.emp_id = e.emp_id
WHERE lk.n > 1 OR e.emp_id IS NULL OR lk.emp_id IS NULL
   OR lk.fname IS DISTINCT FROM e.fname OR lk.lname IS DISTINCT FROM e.lname
   OR lk.salary IS DISTINCT FROM e.salary OR lk.dept_id IS DISTINCT FROM e.dept_id
"""

EXTRACT_LANDING_SQL = "SELECT * FROM employee_extracts"

# ---- jobs over the synced history -------------------------------------------

_HIST = _SYNC + """
, hist AS (
  SELECT ch.emp_id, ch.fname, ch.lname, ch.salary, ch.dept_id, s.ts AS start_date,
    coalesce(sn.ts, sd.ts) AS end_date, coalesce(sn.ts, sd.ts) IS NULL AS is_current
  FROM ch JOIN seqs s ON s.seq = ch.seq
  LEFT JOIN seqs sn ON sn.seq = ch.next_seq
  LEFT JOIN dels ON dels.emp_id = ch.emp_id AND dels.run = ch.run AND ch.next_seq IS NULL
  LEFT JOIN seqs sd ON sd.seq = dels.del_seq)
"""

HISTORY_BETWEEN_TIMES_SQL = _HIST + """
, s1 AS (SELECT * FROM hist WHERE start_date <= TIMESTAMP '2024-03-15 00:00:00'
         AND (end_date IS NULL OR TIMESTAMP '2024-03-15 00:00:00' < end_date)),
s2 AS (SELECT * FROM hist WHERE start_date <= TIMESTAMP '2024-10-15 00:00:00'
         AND (end_date IS NULL OR TIMESTAMP '2024-10-15 00:00:00' < end_date))
SELECT coalesce(s1.emp_id, s2.emp_id) AS emp_id,
  CASE WHEN s1.emp_id IS NULL THEN 'insert' WHEN s2.emp_id IS NULL THEN 'delete' ELSE 'update' END AS change,
  s1.fname AS fname_before, s2.fname AS fname_after, s1.lname AS lname_before, s2.lname AS lname_after,
  s1.salary AS salary_before, s2.salary AS salary_after, s1.dept_id AS dept_id_before, s2.dept_id AS dept_id_after
FROM s1 FULL OUTER JOIN s2 ON s1.emp_id = s2.emp_id
WHERE s1.emp_id IS NULL OR s2.emp_id IS NULL OR s1.fname IS DISTINCT FROM s2.fname OR s1.lname IS DISTINCT FROM s2.lname
   OR s1.salary IS DISTINCT FROM s2.salary OR s1.dept_id IS DISTINCT FROM s2.dept_id
"""

TEMPORAL_JOIN_SQL = _HIST + """
, ts AS (SELECT DISTINCT * FROM timesheets)
SELECT t.entry_id, t.emp_id, t.work_date, t.hours, t.project_code, h.dept_id, h.salary
FROM ts t LEFT JOIN hist h ON h.emp_id = t.emp_id AND h.start_date <= t.work_date::TIMESTAMP
  AND (h.end_date IS NULL OR t.work_date::TIMESTAMP < h.end_date)
"""

HOURS_BY_DEPARTMENT_MONTH_SQL = _HIST + """
, ts AS (SELECT DISTINCT * FROM timesheets),
j AS (SELECT t.work_date, t.hours, h.dept_id FROM ts t LEFT JOIN hist h ON h.emp_id = t.emp_id
      AND h.start_date <= t.work_date::TIMESTAMP AND (h.end_date IS NULL OR t.work_date::TIMESTAMP < h.end_date))
SELECT dept_id, date_trunc('month', work_date)::DATE AS month, sum(hours) AS hours, count(*)::BIGINT AS entries
FROM j GROUP BY ALL
"""

EMPLOYMENT_SPELLS_SQL = _HIST + """
, c AS (SELECT *, CASE WHEN lag(end_date) OVER w IS NULL OR lag(end_date) OVER w <> start_date THEN 1 ELSE 0 END AS brk
        FROM hist WINDOW w AS (PARTITION BY emp_id ORDER BY start_date, end_date)),
c2 AS (SELECT *, sum(brk) OVER (PARTITION BY emp_id ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS chain FROM c)
SELECT emp_id, min(start_date) AS spell_start,
  CASE WHEN bool_or(end_date IS NULL) THEN NULL ELSE max(end_date) END AS spell_end, count(*)::BIGINT AS versions
FROM c2 GROUP BY emp_id, chain
"""

# The current table after each usable extract: an insert or update's row is
# current from its extract until the next change of the key's run, or the
# run's end.
_STATES = _SYNC + """
, states AS (
  SELECT s.extract_id, ch.emp_id, ch.salary, ch.dept_id
  FROM ch JOIN runs r USING (emp_id, run)
  JOIN seqs s ON s.seq >= ch.seq AND s.seq <= coalesce(ch.next_seq - 1, r.last_seq))
"""

HEADCOUNT_BY_EXTRACT_SQL = _STATES + """
SELECT extract_id, dept_id, count(*)::BIGINT AS employees, sum(salary)::BIGINT AS salary_total,
  count(salary)::BIGINT AS salary_count
FROM states GROUP BY extract_id, dept_id
"""

INCREMENTAL_AGGREGATE_SQL = _STATES + """
SELECT dept_id, count(*)::BIGINT AS employees, sum(salary)::BIGINT AS salary_total, count(salary)::BIGINT AS salary_count
FROM states WHERE extract_id = (SELECT max(extract_id) FROM seqs) GROUP BY dept_id
"""

_UNTRACKED = ["email", "manager_id", "title", "hire_date", "row_updated_at", "notes"]

UNTRACKED_DRIFT_SQL = _SYNC + f"""
, kept AS (SELECT c.emp_id, c.seq, {", ".join(f"c.{x} AS n_{x}" for x in _UNTRACKED)},
             {", ".join(f"e.{x} AS o_{x}" for x in _UNTRACKED)}
           FROM ch0 c JOIN ch e ON e.emp_id = c.emp_id AND e.run = c.run AND e.seq < c.seq
             AND (e.next_seq IS NULL OR e.next_seq > c.seq)
           WHERE c.kind IS NULL),
lists AS (SELECT emp_id, seq, list_filter([{", ".join(f"CASE WHEN o_{x} IS DISTINCT FROM n_{x} THEN '{x}' END" for x in _UNTRACKED)}],
            lambda x: x IS NOT NULL) AS columns FROM kept)
SELECT s.extract_id, emp_id, columns FROM lists JOIN seqs s USING (seq) WHERE len(columns) > 0
"""

HISTORY_SNAPSHOT_RECONCILIATION_SQL = _HIST + """
, cleanobs AS (SELECT s.extract_id, s.ts, g.emp_id, g.fname, g.lname, g.salary, g.dept_id
               FROM g JOIN seqs s USING (seq) WHERE NOT g.conflict),
conf AS (SELECT s.extract_id, g.emp_id FROM g JOIN seqs s USING (seq) WHERE g.conflict),
inforce AS (SELECT s.extract_id, h.* FROM hist h JOIN seqs s
            ON h.start_date <= s.ts AND (h.end_date IS NULL OR s.ts < h.end_date)),
j AS (SELECT coalesce(i.extract_id, c.extract_id) AS extract_id, coalesce(i.emp_id, c.emp_id) AS emp_id,
        CASE WHEN i.emp_id IS NULL THEN 'missing' WHEN c.emp_id IS NULL THEN 'extra'
             WHEN i.fname IS DISTINCT FROM c.fname OR i.lname IS DISTINCT FROM c.lname
               OR i.salary IS DISTINCT FROM c.salary OR i.dept_id IS DISTINCT FROM c.dept_id THEN 'mismatch' END AS problem
      FROM inforce i FULL OUTER JOIN cleanobs c ON i.extract_id = c.extract_id AND i.emp_id = c.emp_id)
SELECT j.* FROM j WHERE problem IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM conf WHERE conf.extract_id = j.extract_id AND conf.emp_id = j.emp_id)
"""

CUTOVER_CURRENT_SQL = _SYNC + f"""
, start AS (SELECT emp_id, {", ".join(_NINE)} FROM lastimg JOIN runs r USING (emp_id, run), nmax WHERE r.last_seq = nmax.n),
log AS (SELECT * EXCLUDE (_ingested_at) FROM employee_changes GROUP BY ALL),
lastev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY _commit_version DESC,
             CASE _change_type WHEN 'delete' THEN 1 WHEN 'insert' THEN 2 ELSE 3 END DESC, fname DESC NULLS LAST, lname DESC NULLS LAST, email DESC NULLS LAST, salary DESC NULLS LAST, dept_id DESC NULLS LAST, manager_id DESC NULLS LAST, title DESC NULLS LAST, hire_date DESC NULLS LAST, notes DESC NULLS LAST) AS rn
           FROM log WHERE _change_type <> 'update_preimage') WHERE rn = 1)
SELECT emp_id, {", ".join(_NINE)} FROM start WHERE emp_id NOT IN (SELECT emp_id FROM lastev)
UNION ALL
SELECT emp_id, {", ".join(_NINE)} FROM lastev WHERE _change_type IN ('insert', 'update_postimage')
"""

# ---- streams: their final results equal batch statements ---------------------

PUBLISH_CHANGES_SQL = FEED_WITHOUT_PREIMAGES_SQL.replace("WHERE _change_type <> 'update_preimage'", "")

STREAM_HISTORY_SQL = SCD2_REBUILD_SQL

STREAM_CURRENT_STATE_SQL = _LOG + f"""
, lastev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY _commit_version DESC,
             CASE _change_type WHEN 'delete' THEN 1 WHEN 'insert' THEN 2 ELSE 3 END DESC, fname DESC NULLS LAST, lname DESC NULLS LAST, email DESC NULLS LAST, salary DESC NULLS LAST, dept_id DESC NULLS LAST, manager_id DESC NULLS LAST, title DESC NULLS LAST, hire_date DESC NULLS LAST, notes DESC NULLS LAST) AS rn
           FROM log WHERE _change_type <> 'update_preimage') WHERE rn = 1)
SELECT emp_id, {", ".join(_NINE)} FROM lastev WHERE _change_type IN ('insert', 'update_postimage')
"""

STREAM_DEPARTMENT_NET_CHANGE_SQL = _LOG + """
SELECT dept_id,
  sum(CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE -1 END)::BIGINT AS net_employees,
  coalesce(sum(CASE WHEN salary IS NULL THEN NULL
                    WHEN _change_type IN ('insert', 'update_postimage') THEN salary ELSE -salary END), 0)::BIGINT AS net_salary
FROM log GROUP BY dept_id
"""

# ---- one version of the log applied to a history ------------------------------

_EV_BODY = """
clog AS (SELECT * EXCLUDE (_ingested_at), min(_ingested_at) AS _ingested_at FROM employee_changes GROUP BY ALL),
cev AS (
  SELECT emp_id, _commit_version AS v, max(_commit_timestamp) AS ts,
    arg_max({'fname': fname, 'lname': lname, 'salary': salary, 'dept_id': dept_id}, {'fname_n': fname IS NOT NULL, 'fname': fname, 'lname_n': lname IS NOT NULL, 'lname': lname, 'salary_n': salary IS NOT NULL, 'salary': salary, 'dept_id_n': dept_id IS NOT NULL, 'dept_id': dept_id}) FILTER (WHERE _change_type = 'insert') AS ins,
    coalesce(bool_or(_change_type = 'delete'), FALSE) AS del,
    arg_max({'fname': fname, 'lname': lname, 'salary': salary, 'dept_id': dept_id}, {'fname_n': fname IS NOT NULL, 'fname': fname, 'lname_n': lname IS NOT NULL, 'lname': lname, 'salary_n': salary IS NOT NULL, 'salary': salary, 'dept_id_n': dept_id IS NOT NULL, 'dept_id': dept_id}) FILTER (WHERE _change_type = 'update_preimage') AS pre,
    arg_max({'fname': fname, 'lname': lname, 'salary': salary, 'dept_id': dept_id}, {'fname_n': fname IS NOT NULL, 'fname': fname, 'lname_n': lname IS NOT NULL, 'lname': lname, 'salary_n': salary IS NOT NULL, 'salary': salary, 'dept_id_n': dept_id IS NOT NULL, 'dept_id': dept_id}) FILTER (WHERE _change_type = 'update_postimage') AS post
  FROM clog GROUP BY emp_id, _commit_version),
cev2 AS (
  SELECT *, (pre IS NOT NULL AND post IS NOT NULL AND (pre.fname IS DISTINCT FROM post.fname
     OR pre.lname IS DISTINCT FROM post.lname OR pre.salary IS DISTINCT FROM post.salary
     OR pre.dept_id IS DISTINCT FROM post.dept_id)) AS counted
  FROM cev)
"""

# H0: one open row per clean key of extract 13; F: the busiest version.
_ONE_VERSION = """
WITH d AS (SELECT DISTINCT * EXCLUDE (extract_id, extracted_at) FROM employee_extracts
           WHERE extract_id = 13 AND emp_id IS NOT NULL),
e AS (SELECT * FROM d WHERE emp_id IN (SELECT emp_id FROM d GROUP BY emp_id HAVING count(*) = 1)),
h0 AS (SELECT emp_id, fname, lname, salary, dept_id,
         (SELECT min(extracted_at) FROM employee_extracts WHERE extract_id = 13) AS start_date,
         NULL::TIMESTAMP AS end_date, TRUE AS is_current FROM e),
""" + _EV_BODY + """
, top AS (SELECT _commit_version AS v FROM clog GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
f AS (SELECT cev2.* FROM cev2 JOIN top USING (v))
"""

SCD2_CLOSE_DELETED_SQL = _ONE_VERSION + """
SELECT h.emp_id, h.fname, h.lname, h.salary, h.dept_id, h.start_date, f.ts AS end_date, FALSE AS is_current
FROM h0 h JOIN f ON f.emp_id = h.emp_id WHERE f.del
"""

SCD2_CLOSE_UPDATED_SQL = _ONE_VERSION + """
SELECT h.emp_id, h.fname, h.lname, h.salary, h.dept_id, h.start_date, f.ts AS end_date, FALSE AS is_current
FROM h0 h JOIN f ON f.emp_id = h.emp_id WHERE f.counted
"""

SCD2_OPEN_INSERTED_SQL = _ONE_VERSION + """
SELECT f.emp_id, f.ins.fname, f.ins.lname, f.ins.salary, f.ins.dept_id, f.ts AS start_date,
  NULL::TIMESTAMP AS end_date, TRUE AS is_current
FROM f WHERE f.ins IS NOT NULL AND f.emp_id NOT IN (SELECT emp_id FROM h0)
"""

SCD2_OPEN_VERSIONS_SQL = _ONE_VERSION + """
SELECT f.emp_id, f.post.fname, f.post.lname, f.post.salary, f.post.dept_id, f.ts AS start_date,
  NULL::TIMESTAMP AS end_date, TRUE AS is_current
FROM f WHERE f.counted
"""

SCD2_MERGE_SQL = _ONE_VERSION + """
SELECT h.emp_id, h.fname, h.lname, h.salary, h.dept_id, h.start_date,
  CASE WHEN f.del OR f.counted THEN f.ts END AS end_date, NOT coalesce(f.del OR f.counted, FALSE) AS is_current
FROM h0 h LEFT JOIN f ON f.emp_id = h.emp_id
UNION ALL
SELECT f.emp_id, f.post.fname, f.post.lname, f.post.salary, f.post.dept_id, f.ts, NULL::TIMESTAMP, TRUE FROM f WHERE f.counted
UNION ALL
SELECT f.emp_id, f.ins.fname, f.ins.lname, f.ins.salary, f.ins.dept_id, f.ts, NULL::TIMESTAMP, TRUE
FROM f WHERE NOT f.counted AND f.ins IS NOT NULL AND f.emp_id NOT IN (SELECT emp_id FROM h0)
"""

HISTORY_AFTER_CUTOVER_SQL = _HIST + "," + _EV_BODY + """
, opened0 AS (SELECT emp_id FROM hist WHERE end_date IS NULL),
x AS (SELECT cev2.*, o.emp_id IS NOT NULL AS was_open FROM cev2 LEFT JOIN opened0 o USING (emp_id)
      WHERE counted OR ins IS NOT NULL OR del),
y AS (SELECT *,
        coalesce(lag(NOT del) OVER (PARTITION BY emp_id ORDER BY v), was_open) AS prev_open,
        min(CASE WHEN del OR counted THEN ts END) OVER (PARTITION BY emp_id ORDER BY v
          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_close
      FROM x),
firstclose AS (SELECT emp_id, min(ts) AS c FROM x WHERE del OR counted GROUP BY emp_id)
SELECT * FROM hist WHERE end_date IS NOT NULL
UNION ALL
SELECT h.emp_id, h.fname, h.lname, h.salary, h.dept_id, h.start_date, fc.c, fc.c IS NULL
FROM hist h LEFT JOIN firstclose fc USING (emp_id) WHERE h.end_date IS NULL
UNION ALL
SELECT emp_id, CASE WHEN counted THEN post.fname ELSE ins.fname END, CASE WHEN counted THEN post.lname ELSE ins.lname END,
  CASE WHEN counted THEN post.salary ELSE ins.salary END, CASE WHEN counted THEN post.dept_id ELSE ins.dept_id END,
  ts, next_close, next_close IS NULL
FROM y WHERE counted OR (ins IS NOT NULL AND NOT prev_open)
"""

# Joiners and leavers per extract and department, from the sync's feed.
DEPARTMENT_FLOWS_SQL = (
    "WITH feed AS (" + SYNC_CHANGE_FEED_SQL.strip() + """),
ch AS (
  SELECT emp_id, _commit_version AS v,
    max(CASE WHEN _change_type = 'insert' THEN 1 ELSE 0 END) AS ins,
    max(CASE WHEN _change_type = 'delete' THEN 1 ELSE 0 END) AS del,
    max(CASE WHEN _change_type = 'insert' OR _change_type = 'update_postimage' THEN dept_id END) AS new_dept,
    max(CASE WHEN _change_type = 'delete' OR _change_type = 'update_preimage' THEN dept_id END) AS old_dept,
    max(CASE WHEN _change_type = 'update_postimage' THEN 1 ELSE 0 END) AS upd
  FROM feed GROUP BY emp_id, _commit_version),
m AS (
  SELECT v, new_dept AS dept_id, 1 AS d FROM ch WHERE ins = 1
  UNION ALL SELECT v, old_dept, -1 FROM ch WHERE del = 1
  UNION ALL SELECT v, new_dept, 1 FROM ch WHERE upd = 1 AND old_dept IS DISTINCT FROM new_dept
  UNION ALL SELECT v, old_dept, -1 FROM ch WHERE upd = 1 AND old_dept IS DISTINCT FROM new_dept)
SELECT v AS extract_id, dept_id, count(*) FILTER (WHERE d > 0)::BIGINT AS joiners,
  count(*) FILTER (WHERE d < 0)::BIGINT AS leavers, sum(d)::BIGINT AS net
FROM m GROUP BY v, dept_id
""")

TIMESHEET_DEPARTMENT_AS_OF_SUBMISSION_SQL = f"""
WITH versions AS ({HISTORY_AFTER_CUTOVER_SQL}),
entries AS (SELECT DISTINCT ON (entry_id) entry_id, emp_id, work_date, submitted_at, hours FROM timesheets)
SELECT t.*, s.dept_id AS dept_submitted, w.dept_id AS dept_worked, s.dept_id IS DISTINCT FROM w.dept_id AS drifted
FROM entries t
LEFT JOIN versions s ON s.emp_id = t.emp_id AND s.start_date <= t.submitted_at
  AND (s.end_date IS NULL OR t.submitted_at < s.end_date)
LEFT JOIN versions w ON w.emp_id = t.emp_id AND w.start_date <= t.work_date::TIMESTAMP
  AND (w.end_date IS NULL OR t.work_date::TIMESTAMP < w.end_date)
"""
