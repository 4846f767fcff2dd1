"""Reference SQL (DuckDB) for the department jobs.

``emp_versions`` and ``dept_versions`` are the two histories, as the jobs that keep them return them.
"""

HOURS_BY_DEPARTMENT_TREE_SQL = """
WITH RECURSIVE entries AS (
  SELECT t.entry_id, t.work_date, any_value(t.hours) AS hours, any_value(e.dept_id) AS dept_id
  FROM (SELECT DISTINCT ON (entry_id) * FROM timesheets) t
  LEFT JOIN emp_versions e ON e.emp_id = t.emp_id AND e.start_date <= t.work_date AND (e.end_date IS NULL OR t.work_date < e.end_date)
  GROUP BY ALL),
above AS (
  SELECT DISTINCT dept_id AS own, work_date, dept_id FROM entries
  UNION
  SELECT a.own, a.work_date, d.parent_dept_id
  FROM above a JOIN dept_versions d ON d.dept_id = a.dept_id AND d.start_date <= a.work_date AND (d.end_date IS NULL OR a.work_date < d.end_date)
  WHERE d.parent_dept_id IS NOT NULL)
SELECT a.dept_id, date_trunc('month', e.work_date)::DATE AS month,
  sum(CASE WHEN a.own IS NOT DISTINCT FROM a.dept_id THEN hours END) AS own_hours, sum(hours) AS total_hours, count(*) AS entries
FROM entries e JOIN above a ON a.own IS NOT DISTINCT FROM e.dept_id AND a.work_date = e.work_date
GROUP BY ALL
"""

# Between neighbouring times at which anything changes, everything is constant.
ORPHAN_DEPARTMENT_PERIODS_SQL = """
WITH times AS (
  SELECT start_date AS t FROM emp_versions UNION SELECT end_date FROM emp_versions WHERE end_date IS NOT NULL
  UNION SELECT start_date FROM dept_versions UNION SELECT end_date FROM dept_versions WHERE end_date IS NOT NULL),
spans AS (SELECT t, lead(t) OVER (ORDER BY t) AS until, row_number() OVER (ORDER BY t) AS n FROM times),
orphaned AS (
  SELECT e.emp_id, e.dept_id, s.t, s.until, s.n
  FROM emp_versions e JOIN spans s ON e.start_date <= s.t AND (e.end_date IS NULL OR s.t < e.end_date)
  WHERE e.dept_id IS NOT NULL AND NOT EXISTS (
    FROM dept_versions d WHERE d.dept_id = e.dept_id AND d.start_date <= s.t AND (d.end_date IS NULL OR s.t < d.end_date))),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY emp_id, dept_id ORDER BY n) AS run FROM orphaned)
SELECT emp_id, dept_id, min(t) AS orphaned_from, CASE WHEN count(until) = count(*) THEN max(until) END AS orphaned_to
FROM runs GROUP BY emp_id, dept_id, run
"""

PAYROLL_BY_COST_CENTER_MONTH_SQL = """
WITH months AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-03-01', INTERVAL 1 MONTH))::TIMESTAMP AS m),
times AS (
  SELECT m AS t FROM months UNION SELECT TIMESTAMP '2025-04-01'
  UNION SELECT start_date FROM emp_versions UNION SELECT end_date FROM emp_versions
  UNION SELECT start_date FROM dept_versions UNION SELECT end_date FROM dept_versions),
spans AS (SELECT t, lead(t) OVER (ORDER BY t) AS until FROM times WHERE t BETWEEN '2024-01-01' AND '2025-04-01'),
placed AS (
  SELECT d.cost_center, date_trunc('month', s.t)::DATE AS month, e.salary, epoch_us(s.until) - epoch_us(s.t) AS time
  FROM emp_versions e JOIN spans s ON e.start_date <= s.t AND (e.end_date IS NULL OR s.t < e.end_date) AND s.until IS NOT NULL
  LEFT JOIN dept_versions d ON d.dept_id = e.dept_id AND d.start_date <= s.t AND (d.end_date IS NULL OR s.t < d.end_date))
SELECT cost_center, month,
  sum(time) / (86400e6 * date_diff('day', month, month + INTERVAL 1 MONTH)) AS headcount,
  sum(time::HUGEINT * salary)::DOUBLE / (86400e6 * CASE WHEN year(month) = 2024 THEN 366 ELSE 365 END) AS payroll
FROM placed GROUP BY cost_center, month
"""
