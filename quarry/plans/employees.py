"""Jobs over the employee dimension (``employee_history``), its incoming feed and the departments.

The dimension is SCD type 2: one row per version with ``active_status`` and a validity interval.
Jobs that change a table work on the run's own catalog tables (registered over the given files), write
the next state with ``rewrite_table`` and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from quarry.functions.columns import extract_group, map_codes
from quarry.functions.dates import as_timestamp_literal, utc_date
from quarry.operators.aggregates import label_extremes, top_with_ties
from quarry.operators.asof import days_of, join_as_of
from quarry.operators.changes import (changed_rows, delete_where, latest_per_key, new_keys, scd1_merge,
                                      scd2_merge_history, scd2_merge_keep, snapshot_as_of, split_null_keys)
from quarry.operators.joins import sort_merge_join
from quarry.operators.upkeep import append_evolving, enforce_schema
from quarry.operators.windows import global_ranks, top_n_per_key
from quarry.plans.common import new_run, read_table
from quarry.sources.catalog import copy_table, global_view, rewrite_table, save_in_buckets, sql_function
from quarry.sources.messages import encode_records, publish
from quarry.sources.parts import KEY_RANGE, merge_by_range

BUSINESS = ("name", "salary", "designation", "city")
"""Tracked business columns of an employee besides the key."""

VERSION_COLUMNS = ("employee_id", *BUSINESS, "active_status", "start_date", "end_date")

CITY_CODES = {
    "NVL": "Northvale", "BRW": "Brightwater", "EMR": "Eastmere", "STB": "Stonebridge", "RVH": "Ravenholt",
    "KLM": "Kelmarsh", "DSF": "Duskfield", "AMG": "Ambergate", "WHL": "Westhollow", "PCR": "Pinecrest",
}
"""City abbreviations used in location codes and their names."""

LOCATION_CODE_PATTERN = r"DIV-(\w+)_\d+"
"""Location code: ``DIV-<city abbreviation>_<digits>``."""

DEFAULT_RUN_TIME = "2025-05-01 00:00:00"

EMPLOYEES_PER_RANGE = 1_000_000
"""Employee ids in each range that a merge rewrites as a whole."""

FEED_SCHEMA = StructType([
    StructField("employee_id", LongType()), StructField("name", StringType()), StructField("salary", LongType()),
    StructField("designation", StringType()), StructField("city", StringType()), StructField("dept_id", LongType()),
    StructField("loc_code", StringType()), StructField("hire_date", DateType()),
    StructField("feed_time", TimestampType())])
"""Declared shape of the employee feed; ``employee_id``, ``name`` and ``feed_time`` are required."""


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee dimension (SCD type 2 versions)."""
    return read_table(spark, data_dir, "employee_history")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming employee rows."""
    return read_table(spark, data_dir, "employee_feed")


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department table."""
    return read_table(spark, data_dir, "departments")


def active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active versions (``active_status = 'Y'``); a key with two such rows counts twice."""
    return history(spark, data_dir).where(F.col("active_status") == "Y")


def _emp(spark: SparkSession, data_dir: str) -> DataFrame:
    return active(spark, data_dir).select("employee_id", "name", "dept_id")


ACTIVE_CTE = "WITH a AS (SELECT employee_id, name, dept_id FROM employee_history WHERE active_status = 'Y')\n"


# ---- aggregates and labels -------------------------------------------------------------------------

def largest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments with the most active employees holding a designation, ties kept."""
    counts = active(spark, data_dir).groupBy("dept_id").agg(F.count("designation").alias("employee_count"))
    return top_with_ties(counts, "employee_count", 1).select("dept_id", "employee_count")


LARGEST_DEPARTMENTS_SQL = """
WITH c AS (SELECT dept_id, COUNT(designation) AS employee_count FROM employee_history
           WHERE active_status = 'Y' GROUP BY dept_id)
SELECT dept_id, employee_count FROM c WHERE employee_count = (SELECT MAX(employee_count) FROM c)
"""


def salary_min_max_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest active salary per department."""
    return (active(spark, data_dir).groupBy("dept_id")
            .agg(F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary")))


SALARY_MIN_MAX_SQL = """
SELECT dept_id, MIN(salary) AS min_salary, MAX(salary) AS max_salary
FROM employee_history WHERE active_status = 'Y' GROUP BY dept_id
"""


def label_salary_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active employee labelled 'Highest Salary' / 'lower Salary' within the department."""
    a = active(spark, data_dir).select("employee_id", "dept_id", "salary")
    return label_extremes(a, ["dept_id"], "salary").select("employee_id", "dept_id", "salary", "category")


LABEL_SALARY_EXTREMES_SQL = """
SELECT employee_id, dept_id, salary,
       CASE WHEN salary = MAX(salary) OVER (PARTITION BY dept_id) THEN 'Highest Salary'
            WHEN salary = MIN(salary) OVER (PARTITION BY dept_id) THEN 'lower Salary' END AS category
FROM employee_history WHERE active_status = 'Y'
"""


# ---- joins ---------------------------------------------------------------------------------------

def join_employee_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees with their department name; only employees whose department exists."""
    e, d = _emp(spark, data_dir), departments(spark, data_dir)
    return e.join(d, "dept_id", "inner").select("employee_id", "name", "dept_id", "dept_name")


JOIN_INNER_SQL = ACTIVE_CTE + "SELECT a.employee_id, a.name, a.dept_id, d.dept_name FROM a JOIN departments d ON a.dept_id = d.dept_id"


def join_employee_department_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """All active employees, with the department name where one exists."""
    e, d = _emp(spark, data_dir), departments(spark, data_dir)
    return e.join(d, "dept_id", "left").select("employee_id", "name", "dept_id", "dept_name")


JOIN_LEFT_SQL = ACTIVE_CTE + "SELECT a.employee_id, a.name, a.dept_id, d.dept_name FROM a LEFT JOIN departments d ON a.dept_id = d.dept_id"


def join_employee_department_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join keeping both key columns, to see orphans on either side."""
    e = _emp(spark, data_dir).withColumnRenamed("dept_id", "emp_dept_id")
    d = departments(spark, data_dir)
    return _full_join(e, d, "emp_dept_id").select("employee_id", "name", "emp_dept_id", "dept_id", "dept_name")


def _full_join(employees: DataFrame, depts: DataFrame, key: str) -> DataFrame:
    """A full outer join as a left join and the departments without employees.

    Spark can send the small table to every task for a left join but not for a full one, which would bring all
    employees of a department to one task.
    """
    used = employees.select(F.col(key).alias("_used")).distinct()
    unused = depts.join(used, depts["dept_id"] == F.col("_used"), "left_anti")
    return employees.join(depts, employees[key] == depts["dept_id"], "left").unionByName(unused, allowMissingColumns=True)


JOIN_FULL_SQL = ACTIVE_CTE + ("SELECT a.employee_id, a.name, a.dept_id AS emp_dept_id, d.dept_id, d.dept_name "
                              "FROM a FULL JOIN departments d ON a.dept_id = d.dept_id")


def join_employee_department_full_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join with a single merged department key."""
    e = _emp(spark, data_dir).withColumnRenamed("dept_id", "emp_dept_id")
    return (_full_join(e, departments(spark, data_dir), "emp_dept_id")
            .select(F.coalesce("emp_dept_id", "dept_id").alias("dept_id"), "employee_id", "name", "dept_name"))


JOIN_FULL_USING_SQL = ACTIVE_CTE + ("SELECT COALESCE(a.dept_id, d.dept_id) AS dept_id, a.employee_id, a.name, d.dept_name "
                                    "FROM a FULL JOIN departments d ON a.dept_id = d.dept_id")


def employees_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees whose department exists, each once (semi join)."""
    e, d = _emp(spark, data_dir), departments(spark, data_dir)
    return e.join(d, "dept_id", "left_semi").select("employee_id", "name", "dept_id")


SEMI_SQL = ACTIVE_CTE + "SELECT employee_id, name, dept_id FROM a WHERE dept_id IN (SELECT dept_id FROM departments)"


def employees_without_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees whose department is missing or unknown (anti join)."""
    e, d = _emp(spark, data_dir), departments(spark, data_dir)
    return e.join(d, "dept_id", "left_anti").select("employee_id", "name", "dept_id")


ANTI_SQL = ACTIVE_CTE + ("SELECT employee_id, name, dept_id FROM a WHERE NOT EXISTS "
                         "(SELECT 1 FROM departments d WHERE d.dept_id = a.dept_id)")


def feed_department_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its department name; Spark sends the department table to every task, as it is small."""
    f = feed(spark, data_dir).select("employee_id", "feed_time", "dept_id")
    return f.join(departments(spark, data_dir), "dept_id", "left") \
        .select("employee_id", "feed_time", "dept_id", "dept_name")


FEED_DEPARTMENT_SQL = ("SELECT f.employee_id, f.feed_time, f.dept_id, d.dept_name FROM employee_feed f "
                       "LEFT JOIN departments d ON f.dept_id = d.dept_id")


def feed_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming salary against the active version's salary: a sort-merge join of two large sides."""
    f = feed(spark, data_dir).select("employee_id", "feed_time", F.col("salary").alias("new_salary"))
    a = active(spark, data_dir).select("employee_id", F.col("salary").alias("old_salary"))
    return (sort_merge_join(f, a, "employee_id")
            .select("employee_id", "feed_time", "old_salary", "new_salary",
                    (F.col("new_salary") - F.col("old_salary")).alias("delta")))


FEED_SALARY_CHANGES_SQL = """
SELECT f.employee_id, f.feed_time, h.salary AS old_salary, f.salary AS new_salary, f.salary - h.salary AS delta
FROM employee_feed f JOIN employee_history h ON f.employee_id = h.employee_id WHERE h.active_status = 'Y'
"""


def salary_changes_in_buckets(spark: SparkSession, data_dir: str, buckets: int = 32) -> DataFrame:
    """``feed_salary_changes`` on tables kept in sorted buckets of employee_id, as a join that recurs is best served."""
    run = new_run(spark, "buckets")
    for name, rows in (("feed", feed(spark, data_dir).select("employee_id", "feed_time", F.col("salary").alias("new_salary"))),
                       ("active", active(spark, data_dir).select("employee_id", F.col("salary").alias("old_salary")))):
        save_in_buckets(rows, run.name(name), ["employee_id"], buckets, f"{run.root}/{name}")
    return (sort_merge_join(spark.table(run.name("feed")), spark.table(run.name("active")), "employee_id")
            .select("employee_id", "feed_time", "old_salary", "new_salary", (F.col("new_salary") - F.col("old_salary")).alias("delta")))


# ---- strings, dates, masking -----------------------------------------------------------------------

def location_code_city(spark: SparkSession, data_dir: str, codes: dict[str, str] | None = None) -> DataFrame:
    """City abbreviation from each location code, expanded to a city name (unknown codes pass through)."""
    abbr = extract_group("loc_code", LOCATION_CODE_PATTERN, 1)
    return (history(spark, data_dir).select("employee_id", "loc_code", abbr.alias("city_abbr"))
            .withColumn("city_name", map_codes("city_abbr", codes or CITY_CODES)))


LOCATION_CODE_CITY_SQL = """
SELECT employee_id, loc_code, city_abbr,
       CASE city_abbr WHEN 'NVL' THEN 'Northvale' WHEN 'BRW' THEN 'Brightwater' WHEN 'EMR' THEN 'Eastmere'
            WHEN 'STB' THEN 'Stonebridge' WHEN 'RVH' THEN 'Ravenholt' WHEN 'KLM' THEN 'Kelmarsh'
            WHEN 'DSF' THEN 'Duskfield' WHEN 'AMG' THEN 'Ambergate' WHEN 'WHL' THEN 'Westhollow'
            WHEN 'PCR' THEN 'Pinecrest' ELSE city_abbr END AS city_name
FROM (SELECT employee_id, loc_code, regexp_extract(loc_code, 'DIV-([A-Za-z0-9_]+)_[0-9]+', 1) AS city_abbr
      FROM employee_history)
"""


def long_tenure_employees(spark: SparkSession, data_dir: str, days: int = 400,
                          as_of: str = "2025-05-01") -> DataFrame:
    """Active employees hired more than ``days`` days before ``as_of``."""
    tenure = F.datediff(F.lit(as_of).cast("date"), F.col("hire_date"))
    return (active(spark, data_dir).select("employee_id", "name", "hire_date", tenure.alias("tenure_days"))
            .where(F.col("tenure_days") > days))


LONG_TENURE_SQL = """
SELECT employee_id, name, hire_date, CAST(DATE '2025-05-01' - hire_date AS INTEGER) AS tenure_days
FROM employee_history WHERE active_status = 'Y' AND DATE '2025-05-01' - hire_date > 400
"""


def masked_salary_view(spark: SparkSession, data_dir: str, viewer: str = "auditor",
                       members: tuple[str, ...] = ("hr_admin", "payroll")) -> DataFrame:
    """Salaries through a view that shows the value only to members of a privileged group.

    A SQL function ``mask_salary(salary, is_member)`` is defined once; the view applies it with the
    membership of the viewer, looked up in a membership table.  The base table is not changed.
    """
    run = new_run(spark, "masked_view")
    base = run.attach(data_dir, "employee_history")
    sql_function(spark, "mask_salary", "salary BIGINT, is_member BOOLEAN", "STRING",
                 "CASE WHEN is_member THEN CAST(salary AS STRING) ELSE '***-**-****' END")
    spark.createDataFrame([(m,) for m in members], "user_name string").createOrReplaceTempView(f"{run.database}_members")
    spark.createDataFrame([(viewer,)], "user_name string").createOrReplaceTempView(f"{run.database}_viewer")
    view = f"{run.database}_salaries"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {view} AS
        SELECT employee_id, name,
               mask_salary(salary, EXISTS (SELECT 1 FROM {run.database}_members m
                                            JOIN {run.database}_viewer v ON m.user_name = v.user_name))
                 AS salary_shown
        FROM {base}""")
    return spark.table(view)


# ---- rankings ------------------------------------------------------------------------------------

def rank_employees_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide salary ranking with rank, dense rank and row number, without a single-task window."""
    a = active(spark, data_dir).select("employee_id", "start_date", "salary")
    return global_ranks(a, "salary", ["employee_id", "start_date"]).select(
        "employee_id", "start_date", "salary", "rnk", "drank", "rownum")


RANK_EMPLOYEES_SQL = """
SELECT employee_id, start_date, salary,
       CAST(RANK() OVER (ORDER BY salary DESC) AS INTEGER) AS rnk,
       CAST(DENSE_RANK() OVER (ORDER BY salary DESC) AS INTEGER) AS drank,
       CAST(ROW_NUMBER() OVER (ORDER BY salary DESC, employee_id, start_date) AS INTEGER) AS rownum
FROM employee_history WHERE active_status = 'Y'
"""


def top_paid_workers(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Highest-paid active employees with a known department, ties at the cut kept."""
    joined = active(spark, data_dir).join(departments(spark, data_dir), "dept_id", "inner") \
        .select("employee_id", "name", "salary", "dept_name")
    return top_with_ties(joined, "salary", k).select("employee_id", "name", "salary", "dept_name", "rnk")


TOP_PAID_WORKERS_SQL = """
SELECT employee_id, name, salary, dept_name, rnk FROM (
  SELECT h.employee_id, h.name, h.salary, d.dept_name, CAST(RANK() OVER (ORDER BY h.salary DESC) AS INTEGER) AS rnk
  FROM employee_history h JOIN departments d ON h.dept_id = d.dept_id WHERE h.active_status = 'Y') WHERE rnk <= 1
"""


def top_paid_per_department(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-paid active employees per department, ties at the cut kept."""
    a = active(spark, data_dir).select("dept_id", "employee_id", "start_date", "salary")
    return top_n_per_key(a, ["dept_id"], [F.col("salary").desc()], k, name="rnk", how="rank")


TOP_PAID_PER_DEPT_SQL = """
SELECT dept_id, employee_id, start_date, salary, rnk FROM (
  SELECT dept_id, employee_id, start_date, salary,
         CAST(RANK() OVER (PARTITION BY dept_id ORDER BY salary DESC) AS INTEGER) AS rnk
  FROM employee_history WHERE active_status = 'Y') WHERE rnk <= 3
"""


# ---- change detection and slowly changing dimensions -------------------------------------------------

def _feed_order():
    return [F.col("feed_time").desc(), F.col("salary").desc_nulls_last(), F.col("name").desc_nulls_last(),
            F.col("designation").desc_nulls_last(), F.col("city").desc_nulls_last()]


def latest_feed(fd: DataFrame) -> DataFrame:
    """One feed row per employee: the latest feed_time; ties to the greater salary, name, designation, city."""
    return latest_per_key(fd, ["employee_id"], _feed_order())


def new_keys_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose employee_id is not in the dimension (null keys included)."""
    return new_keys(feed(spark, data_dir), history(spark, data_dir), ["employee_id"])


NEW_KEYS_SQL = ("SELECT * FROM employee_feed f WHERE NOT EXISTS "
                "(SELECT 1 FROM employee_history h WHERE h.employee_id = f.employee_id)")


def changed_rows_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose business values match no stored version (null-safe, exact text)."""
    cols = ["employee_id", *BUSINESS]
    return changed_rows(feed(spark, data_dir), history(spark, data_dir), cols)


CHANGED_ROWS_SQL = """
SELECT * FROM employee_feed f WHERE NOT EXISTS (
  SELECT 1 FROM employee_history h WHERE h.employee_id IS NOT DISTINCT FROM f.employee_id
    AND h.name IS NOT DISTINCT FROM f.name AND h.salary IS NOT DISTINCT FROM f.salary
    AND h.designation IS NOT DISTINCT FROM f.designation AND h.city IS NOT DISTINCT FROM f.city)
"""


def _merge_source(spark: SparkSession, run, data_dir: str) -> DataFrame:
    """Feed rows with a key (one per key); rows without one are written to a quarantine table."""
    ok, bad = split_null_keys(feed(spark, data_dir), ["employee_id"])
    rewrite_table(spark, run.name("employee_feed_quarantine"), bad, run.root)
    return latest_feed(ok)


def scd1_merge_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the current-state employee table (type 1: no history)."""
    run = new_run(spark, "scd1")
    target = run.name("employees_current")
    current = latest_per_key(history(spark, data_dir).where(F.col("active_status") == "Y"), ["employee_id"],
                             [F.col("start_date").desc(), F.col("end_date").desc()])
    rewrite_table(spark, target, current.select("employee_id", *BUSINESS), run.root)
    source = _merge_source(spark, run, data_dir).select("employee_id", *BUSINESS)
    merge_by_range(spark, target, source, "employee_id", EMPLOYEES_PER_RANGE,
                   lambda stored, rows: scd1_merge(stored, rows, ["employee_id"]), run.root)
    return spark.table(target).drop(KEY_RANGE)


def scd2_merge_employees(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME,
                         keep: int = 2) -> DataFrame:
    """Type 2 merge comparing with every stored version and keeping two versions per employee."""
    run = new_run(spark, "scd2")
    name = run.attach(data_dir, "employee_history")
    source = _merge_source(spark, run, data_dir)
    merge_by_range(spark, name, source, "employee_id", EMPLOYEES_PER_RANGE, lambda stored, rows: scd2_merge_keep(
        stored, rows, "employee_id", list(BUSINESS), as_timestamp_literal(run_time), keep=keep).select(*VERSION_COLUMNS), run.root)
    return spark.table(name).drop(KEY_RANGE)


def scd2_full_history_employees(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Type 2 merge keeping every version, comparing with each employee's current version."""
    run = new_run(spark, "scd2h")
    name = run.attach(data_dir, "employee_history")
    source = _merge_source(spark, run, data_dir)
    merge_by_range(spark, name, source, "employee_id", EMPLOYEES_PER_RANGE, lambda stored, rows: scd2_merge_history(
        stored, rows, "employee_id", list(BUSINESS), as_timestamp_literal(run_time)).select(*VERSION_COLUMNS), run.root)
    return spark.table(name).drop(KEY_RANGE)


def delete_where_employees(spark: SparkSession, data_dir: str, city: str = "Kelmarsh") -> DataFrame:
    """Delete the dimension rows of one city and rewrite the table (null city rows stay)."""
    run = new_run(spark, "delete")
    name = run.attach(data_dir, "employee_history")
    rewrite_table(spark, name, delete_where(spark.table(name), F.col("city") == F.lit(city)), run.root)
    return spark.table(name)


DELETE_WHERE_SQL = "SELECT * FROM employee_history WHERE city IS NULL OR city <> 'Kelmarsh'"

DEFAULT_SNAPSHOT = "2024-07-01 00:00:00"


def snapshot_as_of_employees(spark: SparkSession, data_dir: str, instant: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The versions valid at ``instant`` (start <= instant < end)."""
    h = history(spark, data_dir).select(*VERSION_COLUMNS)
    return snapshot_as_of(h, as_timestamp_literal(instant))


SNAPSHOT_SQL = """
SELECT employee_id, name, salary, designation, city, active_status, start_date, end_date FROM employee_history
WHERE start_date <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND TIMESTAMPTZ '2024-07-01 00:00:00+00' < end_date
"""


def feed_with_valid_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee feed row with the stored version that was valid at its ``feed_time``.

    Columns: those of the feed, and valid_salary, valid_designation, valid_city and valid_from, which are null where
    no version was valid.  Of versions that overlap, the one that started last counts, then the greater end, salary,
    designation and city (null least).
    """
    versions = history(spark, data_dir).select("employee_id", *[F.col(c).alias(f"valid_{c}") for c in ("salary", "designation", "city")],
                                               F.col("start_date").alias("valid_from"), "end_date")
    found = join_as_of(feed(spark, data_dir), versions, ["employee_id"], "feed_time", "valid_from", days_of,
                       prefer=["end_date", "valid_salary", "valid_designation", "valid_city"])
    valid = F.col("feed_time") < F.col("end_date")
    return found.withColumns({c: F.when(valid, F.col(c)) for c in found.columns if c.startswith("valid_")}).drop("end_date")


FEED_WITH_VALID_VERSIONS_SQL = """
SELECT f.*, CASE WHEN ok THEN v.salary END AS valid_salary, CASE WHEN ok THEN v.designation END AS valid_designation,
       CASE WHEN ok THEN v.city END AS valid_city, CASE WHEN ok THEN v.start_date END AS valid_from
FROM employee_feed f LEFT JOIN LATERAL (
  SELECT *, f.feed_time < end_date AS ok FROM employee_history h WHERE h.employee_id = f.employee_id AND start_date <= f.feed_time
  ORDER BY start_date DESC, end_date DESC, salary DESC NULLS LAST, designation DESC NULLS LAST, city DESC NULLS LAST LIMIT 1) v ON true
"""


def table_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back the dimension up into a copy table, then restore the dimension from the copy.

    The dimension is first copied into a table the run owns, since the given files are read-only.
    """
    run = new_run(spark, "backup")
    original, backup = run.name("employee_history"), run.name("employee_history_backup")
    rewrite_table(spark, original, history(spark, data_dir), run.root)
    spark.sql(f"CREATE TABLE {backup} USING parquet LOCATION '{run.root}/backup' AS SELECT * FROM {original} WHERE false")
    copy_table(spark, original, backup)
    copy_table(spark, backup, original)
    return spark.table(original)


def append_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed rows to the dimension table, widening its schema with the feed's new column."""
    run = new_run(spark, "evolve")
    name = run.name("employee_history")
    rewrite_table(spark, name, history(spark, data_dir), run.root)
    fd = feed(spark, data_dir)
    stored = spark.table(name)
    added = [f for f in fd.schema.fields if f.name not in stored.columns]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    widened = spark.table(name)
    aligned = append_evolving(widened.limit(0), fd).select(*widened.columns)
    aligned.write.insertInto(name)
    return spark.table(name)


def enforce_schema_employee_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed against its declared schema; write accepted rows and quarantine the rest."""
    run = new_run(spark, "enforce")
    accepted, quarantined = enforce_schema(feed(spark, data_dir), FEED_SCHEMA, ["employee_id", "name", "feed_time"])
    rewrite_table(spark, run.name("employee_feed_quarantine"), quarantined, run.root)
    rewrite_table(spark, run.name("employee_feed_accepted"), accepted, run.root)
    return spark.table(run.name("employee_feed_accepted"))


ENFORCE_SCHEMA_SQL = ("SELECT * FROM employee_feed WHERE employee_id IS NOT NULL AND name IS NOT NULL "
                      "AND feed_time IS NOT NULL")


def publish_employee_messages(spark: SparkSession, data_dir: str, sink_format: str = "parquet",
                              options: dict[str, str] | None = None) -> DataFrame:
    """Encode feed rows as ``employee_id,name,city`` UTF-8 messages and send them to a topic.

    With ``sink_format='kafka'`` and the broker options the messages go to a real topic; by default
    they are written as a Parquet folder of messages under the run folder and read back.
    """
    msgs = encode_records(feed(spark, data_dir), ["employee_id", "name", "city"])
    if sink_format == "parquet" and not options:
        run = new_run(spark, "publish")
        options = {"path": f"{run.root}/topic"}
        publish(msgs, sink_format, options)
        return spark.read.parquet(options["path"])
    publish(msgs, sink_format, options or {})
    return msgs


def salary_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee version (ordered by start), the previous version's salary and the change against it."""
    from quarry.operators.windows import shift_in_series

    h = history(spark, data_dir).select("employee_id", "start_date", "end_date", "salary")
    out = shift_in_series(h, ["employee_id"], ["start_date", "end_date"], "salary", "previous_salary")
    return out.select("employee_id", "start_date", "salary", "previous_salary",
                      (F.col("salary") - F.col("previous_salary")).alias("salary_change"))


SALARY_VERSION_CHANGES_SQL = """
SELECT employee_id, start_date, salary, LAG(salary) OVER w AS previous_salary, salary - LAG(salary) OVER w AS salary_change
FROM employee_history WINDOW w AS (PARTITION BY employee_id ORDER BY start_date, end_date)
"""


_LATEST_FEED_CTE = """
s AS (SELECT employee_id, name, salary, designation, city FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY feed_time DESC, salary DESC NULLS LAST,
               name DESC NULLS LAST, designation DESC NULLS LAST, city DESC NULLS LAST) AS rn
        FROM employee_feed WHERE employee_id IS NOT NULL) WHERE rn = 1)"""

_SAME_BUSINESS = ("{a}.employee_id IS NOT DISTINCT FROM {b}.employee_id AND {a}.name IS NOT DISTINCT FROM {b}.name "
                  "AND {a}.salary IS NOT DISTINCT FROM {b}.salary AND {a}.designation IS NOT DISTINCT FROM "
                  "{b}.designation AND {a}.city IS NOT DISTINCT FROM {b}.city")

SCD1_MERGE_SQL = f"""
WITH t AS (SELECT employee_id, name, salary, designation, city FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY start_date DESC, end_date DESC) AS rn
        FROM employee_history WHERE active_status = 'Y') WHERE rn = 1),
{_LATEST_FEED_CTE}
SELECT * FROM s UNION ALL SELECT * FROM t WHERE employee_id NOT IN (SELECT employee_id FROM s)
"""

SCD2_MERGE_SQL = f"""
WITH {_LATEST_FEED_CTE.strip()},
fresh AS (SELECT s.*, 'Y' AS active_status, TIMESTAMPTZ '{DEFAULT_RUN_TIME}+00' AS start_date,
                 TIMESTAMPTZ '9999-12-31 00:00:00+00' AS end_date
          FROM s WHERE NOT EXISTS (SELECT 1 FROM employee_history h WHERE {_SAME_BUSINESS.format(a='h', b='s')})),
allv AS (SELECT employee_id, name, salary, designation, city, active_status, start_date, end_date FROM employee_history
         UNION ALL SELECT * FROM fresh),
r AS (SELECT *, ROW_NUMBER() OVER w AS rn, LAG(start_date) OVER w AS newer FROM allv
      WINDOW w AS (PARTITION BY employee_id ORDER BY start_date DESC, active_status DESC, end_date DESC))
SELECT employee_id, name, salary, designation, city, CASE WHEN rn = 1 THEN active_status ELSE 'N' END AS active_status,
       start_date, CASE WHEN rn = 1 THEN end_date ELSE newer END AS end_date
FROM r WHERE rn <= 2
"""

SCD2_FULL_HISTORY_SQL = f"""
WITH {_LATEST_FEED_CTE.strip()},
cur AS (SELECT employee_id, name, salary, designation, city FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY start_date DESC, end_date DESC) AS rn
        FROM employee_history WHERE active_status = 'Y') WHERE rn = 1),
fresh AS (SELECT s.*, 'Y' AS active_status, TIMESTAMPTZ '{DEFAULT_RUN_TIME}+00' AS start_date,
                 TIMESTAMPTZ '9999-12-31 00:00:00+00' AS end_date
          FROM s WHERE NOT EXISTS (SELECT 1 FROM cur WHERE {_SAME_BUSINESS.format(a='cur', b='s')})),
allv AS (SELECT employee_id, name, salary, designation, city, active_status, start_date, end_date FROM employee_history
         UNION ALL SELECT * FROM fresh),
r AS (SELECT *, LEAD(start_date) OVER (PARTITION BY employee_id ORDER BY start_date, active_status, end_date) AS nxt
      FROM allv)
SELECT employee_id, name, salary, designation, city, CASE WHEN nxt IS NULL THEN 'Y' ELSE 'N' END AS active_status,
       start_date, COALESCE(nxt, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS end_date
FROM r
"""

MASKED_SALARY_VIEW_SQL = "SELECT employee_id, name, '***-**-****' AS salary_shown FROM employee_history"

TABLE_BACKUP_RESTORE_SQL = "SELECT * FROM employee_history"

APPEND_EVOLVING_SQL = """
SELECT *, CAST(NULL AS TIMESTAMPTZ) AS feed_time FROM employee_history
UNION ALL
SELECT employee_id, name, salary, designation, city, dept_id, loc_code, hire_date, NULL, NULL, NULL, feed_time
FROM employee_feed
"""

PUBLISH_MESSAGES_SQL = """
SELECT CAST(NULL AS BLOB) AS key,
       encode(COALESCE(CAST(employee_id AS VARCHAR), '') || ',' || COALESCE(name, '') || ',' || COALESCE(city, '')) AS value
FROM employee_feed
"""


def global_view_departments(spark: SparkSession, data_dir: str, view: str = "departments") -> DataFrame:
    """Publish the departments to all sessions of the application and read them back in another session."""
    name = global_view(departments(spark, data_dir), view)
    return spark.newSession().table(name)


GLOBAL_VIEW_DEPARTMENTS_SQL = "SELECT dept_id, dept_name FROM departments"


def monthly_payroll(spark: SparkSession, data_dir: str, last_month: str = "2025-01-01") -> DataFrame:
    """Headcount and payroll per department at the start of each month up to ``last_month``.

    Of an employee's versions in force the one that started last counts, then the one with the greater salary.
    """
    def month_of_last_instant_before(ts: str):
        return F.trunc(utc_date(F.col(ts) - F.expr("INTERVAL 1 MICROSECOND")), "MM")

    spans = (history(spark, data_dir).where("end_date IS NOT NULL")
             .withColumn("first", F.add_months(month_of_last_instant_before("start_date"), 1))
             .withColumn("last", F.least(month_of_last_instant_before("end_date"), F.lit(last_month).cast("date")))
             .where("first <= last"))
    in_force = (spans.withColumn("month", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")))
                .groupBy("month", "employee_id").agg(F.max(F.struct("start_date", "salary", "dept_id")).alias("v")))
    totals = (in_force.groupBy("month", "v.dept_id")
              .agg(F.count("*").alias("headcount"), F.sum("v.salary").alias("payroll")))
    names = departments(spark, data_dir).groupBy("dept_id").agg(F.min("dept_name").alias("dept_name"))
    return totals.join(names, "dept_id", "left").select("month", "dept_id", "dept_name", "headcount", "payroll")


MONTHLY_PAYROLL_SQL = """
WITH m AS (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS month),
v AS (SELECT month, h.*, ROW_NUMBER() OVER (PARTITION BY month, employee_id
             ORDER BY start_date DESC, salary DESC NULLS LAST, dept_id DESC NULLS LAST) AS rn
      FROM m JOIN employee_history h ON start_date <= month AT TIME ZONE 'UTC' AND month AT TIME ZONE 'UTC' < end_date)
SELECT CAST(month AS DATE) AS month, v.dept_id, MIN(d.dept_name) AS dept_name, COUNT(*) AS headcount, CAST(SUM(salary) AS BIGINT) AS payroll
FROM v LEFT JOIN departments d ON v.dept_id = d.dept_id WHERE rn = 1 GROUP BY 1, 2
"""
