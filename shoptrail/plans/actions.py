"""Jobs over the action log: cohorts, categories, funnel and regional reports.

Each ``*_SQL`` constant states the same result in plain SQL over tables named
like the inputs; it is a readable second definition used to test the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions import split_id_list as split
from shoptrail.operators import categories as cat
from shoptrail.operators import cohort as coh
from shoptrail.operators import funnel, regions
from shoptrail.operators.cohort import AttributeFilter
from shoptrail.plans.params import ATTRIBUTE_SEGMENT, MARCH_2026, ReportParams
from shoptrail.schema import conform_actions as conform
from shoptrail.session import run_dir
from shoptrail.sources.tables import Tables

# --- shared SQL fragments ----------------------------------------------------

_ACTION_TYPE_SQL = """CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL THEN 'order'
         WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'search' END"""
_CATS_SQL = """CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1
              THEN [CAST(click_category_id AS VARCHAR)]
         WHEN order_category_ids IS NOT NULL
              THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
         WHEN pay_category_ids IS NOT NULL
              THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '')
         ELSE []::VARCHAR[] END"""
_COHORT_CTE = """cohort AS (
  SELECT a.* FROM user_visit_action a
  WHERE a.date BETWEEN '2026-03-03' AND '2026-03-27'
    AND TRY_CAST(a.user_id AS BIGINT) IN (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50))"""
_COUNTS_CTE = """typed AS (SELECT {type} AS t, {cats} AS cats FROM {src}),
counts AS (
  SELECT c AS category_id,
         count(*) FILTER (WHERE t = 'click') AS click_count,
         count(*) FILTER (WHERE t = 'order') AS order_count,
         count(*) FILTER (WHERE t = 'pay') AS pay_count
  FROM (SELECT t, unnest(cats) AS c FROM typed) GROUP BY c)"""
_TOP10_CTE = """top10 AS (
  SELECT * FROM counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10)"""
_TRANSITIONS_CTE = """moves AS (
  SELECT session_id, action_time, page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id NULLS LAST)
           AS next_page_id
  FROM {src})"""
_PRODUCT_CLICKS_CTE = """pc AS (
  SELECT a.session_id, a.action_time, a.city_id, c.city_name, c.area,
         a.click_product_id AS product_id, p.product_name, p.extend_info
  FROM user_visit_action a
  JOIN city_info c ON a.city_id = c.city_id
  JOIN product_info p ON a.click_product_id = p.product_id
  WHERE a.click_product_id > -1)"""
_FLOW_STEPS = "(VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) s(a, b)"


def _pct_sql(x: str) -> str:
    return f"regexp_replace(printf('%.2f', ({x}) * 100), '^0[.]', '.') || '%'"


_CITY_SUMMARY_CTE = """per_city AS (
  SELECT area, product_name, city_name, count(*) AS n FROM pc GROUP BY area, product_name, city_name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area, product_name
                               ORDER BY city_name IS NULL, n DESC, city_name) AS r
  FROM per_city),
grp AS (
  SELECT area, product_name, sum(n) AS click_count,
         coalesce(sum(n) FILTER (WHERE city_name IS NOT NULL), 0) AS named,
         max(city_name) FILTER (WHERE r = 1 AND city_name IS NOT NULL) AS c1,
         max(n) FILTER (WHERE r = 1 AND city_name IS NOT NULL) AS n1,
         max(city_name) FILTER (WHERE r = 2 AND city_name IS NOT NULL) AS c2,
         max(n) FILTER (WHERE r = 2 AND city_name IS NOT NULL) AS n2
  FROM ranked GROUP BY area, product_name),
remarks AS (
  SELECT area, product_name, click_count,
         concat_ws(',',
           CASE WHEN c1 IS NOT NULL THEN c1 || ':' || """ + _pct_sql("n1 / named") + """ END,
           CASE WHEN c2 IS NOT NULL THEN c2 || ':' || """ + _pct_sql("n2 / named") + """ END,
           '其他:' || """ + _pct_sql(
    "CASE WHEN named = 0 THEN 1.0 ELSE (named - coalesce(n1, 0) - coalesce(n2, 0)) / named END"
) + """) AS remark
  FROM grp)"""

# --- input binding -------------------------------------------------------------


def conform_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The action log bound by column name to its fixed schema."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/user_visit_action.parquet"))


CONFORM_ACTIONS_SQL = "SELECT * FROM user_visit_action"

# --- cohort ------------------------------------------------------------------


def cohort_actions(spark: SparkSession, folder: str, params: ReportParams = MARCH_2026) -> DataFrame:
    """Actions of known users in the age bounds whose log day is in the day bounds."""
    t = Tables.of(spark, folder)
    return coh.cohort_actions(t.actions, t.users, params.start_date, params.end_date,
                              params.start_age, params.end_age)


COHORT_ACTIONS_SQL = f"WITH {_COHORT_CTE} SELECT * FROM cohort"


def shared_cohort(spark: SparkSession, folder: str, params: ReportParams = MARCH_2026) -> DataFrame:
    """The cohort materialised once in the shared folder and read back.

    Several reports over one cohort read this copy instead of recomputing the
    join, and its lineage is cut: a lost executor costs a re-read.
    """
    path = run_dir(spark, "cohort")
    cohort_actions(spark, folder, params).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SHARED_COHORT_SQL = COHORT_ACTIONS_SQL


def filter_date_range(spark: SparkSession, folder: str, params: ReportParams = MARCH_2026) -> DataFrame:
    return coh.filter_date_range(Tables.of(spark, folder).actions, params.start_date, params.end_date)


FILTER_DATE_RANGE_SQL = """SELECT * FROM user_visit_action
WHERE date BETWEEN '2026-03-03' AND '2026-03-27'"""


def filter_age_range(spark: SparkSession, folder: str, params: ReportParams = MARCH_2026) -> DataFrame:
    return coh.filter_age_range(Tables.of(spark, folder).users, params.start_age, params.end_age)


FILTER_AGE_RANGE_SQL = "SELECT DISTINCT user_id FROM user_info WHERE age BETWEEN 20 AND 50"


def join_users(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.of(spark, folder)
    return coh.join_users(t.actions, t.users)


JOIN_USERS_SQL = """SELECT * FROM user_visit_action
WHERE TRY_CAST(user_id AS BIGINT) IN (SELECT user_id FROM user_info)"""


def cohort_by_attributes(spark: SparkSession, folder: str,
                         segment: AttributeFilter = ATTRIBUTE_SEGMENT) -> DataFrame:
    """Actions of one user and action segment (profession, gender, city, category)."""
    t = Tables.of(spark, folder)
    return coh.cohort_by_attributes(t.actions, t.users, segment)


COHORT_BY_ATTRIBUTES_SQL = """SELECT * FROM user_visit_action a
WHERE TRY_CAST(a.user_id AS BIGINT) IN (
        SELECT user_id FROM user_info
        WHERE professional IN ('engineer', 'teacher') AND gender = 'F')
  AND a.city_id IN (110, 120, 130, 140, 150, 160, 170, 180, 190, 200)
  AND (CAST(a.click_category_id AS VARCHAR) IN ('1', '2', '3')
       OR list_has_any(string_split(a.order_category_ids, ','), ['1', '2', '3'])
       OR list_has_any(string_split(a.pay_category_ids, ','), ['1', '2', '3']))"""

# --- action typing -------------------------------------------------------------


def classify_action(spark: SparkSession, folder: str) -> DataFrame:
    return cat.classify_action(Tables.of(spark, folder).actions)


CLASSIFY_ACTION_SQL = f"SELECT *, {_ACTION_TYPE_SQL} AS action_type FROM user_visit_action"


def split_id_list(spark: SparkSession, folder: str) -> DataFrame:
    a = Tables.of(spark, folder).actions
    return a.select("session_id", "action_time",
                    *[split(c).alias(c) for c in ("order_category_ids", "order_product_ids",
                                                   "pay_category_ids", "pay_product_ids")])


SPLIT_ID_LIST_SQL = """SELECT session_id, action_time,
  list_filter(string_split(order_category_ids, ','), lambda x: x <> '') AS order_category_ids,
  list_filter(string_split(order_product_ids, ','), lambda x: x <> '') AS order_product_ids,
  list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') AS pay_category_ids,
  list_filter(string_split(pay_product_ids, ','), lambda x: x <> '') AS pay_product_ids
FROM user_visit_action"""


def explode_categories(spark: SparkSession, folder: str) -> DataFrame:
    return cat.explode_categories(Tables.of(spark, folder).actions)


EXPLODE_CATEGORIES_SQL = f"""SELECT session_id, action_time, t AS action_type, unnest(cats) AS category_id
FROM (SELECT session_id, action_time, {_ACTION_TYPE_SQL} AS t, {_CATS_SQL} AS cats
      FROM user_visit_action)"""

# --- categories ----------------------------------------------------------------


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, orders and payments per category over the whole log."""
    return cat.category_counts(Tables.of(spark, folder).actions)


CATEGORY_COUNTS_SQL = "WITH " + _COUNTS_CTE.format(
    type=_ACTION_TYPE_SQL, cats=_CATS_SQL, src="user_visit_action") + " SELECT * FROM counts"


def category_top10(spark: SparkSession, folder: str, params: ReportParams = MARCH_2026) -> DataFrame:
    """The cohort's ten top categories by clicks, then orders, then payments."""
    return cat.category_top10(cohort_actions(spark, folder, params), params.task_id,
                              params.top_categories)


CATEGORY_TOP10_SQL = ("WITH " + _COHORT_CTE + ",\n" + _COUNTS_CTE.format(
    type=_ACTION_TYPE_SQL, cats=_CATS_SQL, src="cohort") + ",\n" + _TOP10_CTE +
    "\nSELECT 'task-0001' AS task_id, category_id, click_count, order_count, pay_count FROM top10")


def category_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cat.category_session_counts(Tables.of(spark, folder).actions)


CATEGORY_SESSION_COUNTS_SQL = f"""SELECT category_id, session_id, count(*) AS action_count
FROM (SELECT session_id, unnest(list_distinct({_CATS_SQL})) AS category_id FROM user_visit_action)
GROUP BY category_id, session_id"""


def top_sessions_all_categories(spark: SparkSession, folder: str,
                                params: ReportParams = MARCH_2026) -> DataFrame:
    return cat.top_sessions_all_categories(Tables.of(spark, folder).actions, params.top_sessions)


TOP_SESSIONS_ALL_CATEGORIES_SQL = f"""SELECT category_id, session_id, action_count FROM (
  SELECT category_id, session_id, count(*) AS action_count
  FROM (SELECT session_id, unnest(list_distinct({_CATS_SQL})) AS category_id
        FROM user_visit_action)
  GROUP BY category_id, session_id)
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY action_count DESC, session_id) <= 10"""


def _cohort_and_top(spark: SparkSession, folder: str, params: ReportParams):
    cohort = cohort_actions(spark, folder, params)
    return cohort, cat.top_categories(cohort, params.top_categories)


def category_top_sessions(spark: SparkSession, folder: str,
                          params: ReportParams = MARCH_2026) -> DataFrame:
    """For each top category of the cohort, its ten most active sessions."""
    cohort, top = _cohort_and_top(spark, folder, params)
    return cat.category_top_sessions(cohort, top, params.task_id, params.top_sessions)


_COHORT_TOP10_CTES = ("WITH " + _COHORT_CTE + ",\n" + _COUNTS_CTE.format(
    type=_ACTION_TYPE_SQL, cats=_CATS_SQL, src="cohort") + ",\n" + _TOP10_CTE)

CATEGORY_TOP_SESSIONS_SQL = _COHORT_TOP10_CTES + f""",
touched AS (SELECT session_id, unnest(list_distinct({_CATS_SQL})) AS category_id FROM cohort),
sc AS (SELECT category_id, session_id, count(*) AS click_count FROM touched
       WHERE category_id IN (SELECT category_id FROM top10) GROUP BY category_id, session_id)
SELECT 'task-0001' AS task_id, category_id, session_id, click_count FROM sc
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) <= 10"""


def semi_join_top_categories(spark: SparkSession, folder: str,
                             params: ReportParams = MARCH_2026) -> DataFrame:
    cohort, top = _cohort_and_top(spark, folder, params)
    return cat.semi_join_top_categories(cohort, top)


SEMI_JOIN_TOP_CATEGORIES_SQL = _COHORT_TOP10_CTES + f"""
SELECT * FROM cohort WHERE list_has_any({_CATS_SQL}, (SELECT list(category_id) FROM top10))"""


def intersect_id_lists(spark: SparkSession, folder: str,
                       params: ReportParams = MARCH_2026) -> DataFrame:
    cohort, top = _cohort_and_top(spark, folder, params)
    return cat.intersect_id_lists(cohort, top)


INTERSECT_ID_LISTS_SQL = _COHORT_TOP10_CTES + f""",
top_list AS (SELECT list(category_id) AS ids FROM top10),
lists AS (SELECT session_id, action_time, {_ACTION_TYPE_SQL} AS action_type, {_CATS_SQL} AS cats
          FROM cohort)
SELECT session_id, action_time, action_type,
       list_sort(list_distinct(list_intersect(cats, top_list.ids))) AS top_categories
FROM lists, top_list
WHERE action_type IN ('order', 'pay') AND list_has_any(cats, top_list.ids)"""

# --- funnel --------------------------------------------------------------------


def page_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.page_visit_counts(Tables.of(spark, folder).actions)


PAGE_VISIT_COUNTS_SQL = """SELECT page_id, count(*) AS visits FROM user_visit_action
WHERE page_id IS NOT NULL GROUP BY page_id"""


def session_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.session_transitions(Tables.of(spark, folder).actions)


SESSION_TRANSITIONS_SQL = "WITH " + _TRANSITIONS_CTE.format(src="user_visit_action") + \
    " SELECT * FROM moves"


def page_jump_counts(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.page_jump_counts(Tables.of(spark, folder).actions)


PAGE_JUMP_COUNTS_SQL = "WITH " + _TRANSITIONS_CTE.format(src="user_visit_action") + """
SELECT page_id, next_page_id, count(*) AS jumps FROM moves
WHERE page_id IS NOT NULL AND next_page_id IS NOT NULL GROUP BY page_id, next_page_id"""


def filter_flow_pages(spark: SparkSession, folder: str, params: ReportParams = MARCH_2026) -> DataFrame:
    return funnel.filter_flow_pages(Tables.of(spark, folder).actions, params.flow)


FILTER_FLOW_PAGES_SQL = "SELECT * FROM user_visit_action WHERE page_id IN (1, 2, 3, 4, 5, 6, 7)"


def filter_flow_jumps(spark: SparkSession, folder: str, params: ReportParams = MARCH_2026) -> DataFrame:
    return funnel.filter_flow_jumps(Tables.of(spark, folder).actions, params.flow)


FILTER_FLOW_JUMPS_SQL = "WITH " + _TRANSITIONS_CTE.format(src="user_visit_action") + f"""
SELECT m.* FROM moves m JOIN {_FLOW_STEPS} ON m.page_id = s.a AND m.next_page_id = s.b"""


def page_conversion(spark: SparkSession, folder: str, params: ReportParams = MARCH_2026) -> DataFrame:
    """Single-hop conversion along the page flow over the cohort."""
    return funnel.page_conversion(cohort_actions(spark, folder, params), params.flow,
                                  params.task_id)


PAGE_CONVERSION_SQL = "WITH " + _COHORT_CTE + ",\n" + _TRANSITIONS_CTE.format(src="cohort") + f""",
jumps AS (SELECT page_id, next_page_id, count(*) AS jumps FROM moves
          JOIN {_FLOW_STEPS} ON page_id = s.a AND next_page_id = s.b
          GROUP BY page_id, next_page_id),
visits AS (SELECT page_id, count(*) AS visits FROM cohort WHERE page_id IS NOT NULL GROUP BY page_id)
SELECT 'task-0001' AS task_id, j.page_id || '->' || j.next_page_id AS page_flow,
       {_pct_sql("jumps / visits")} AS rate, jumps, visits
FROM jumps j JOIN visits v ON j.page_id = v.page_id"""

# --- regions -------------------------------------------------------------------


def _regional(spark: SparkSession, folder: str):
    t = Tables.of(spark, folder)
    return t.actions, t.cities, t.products


def filter_product_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return regions.filter_product_clicks(Tables.of(spark, folder).actions)


FILTER_PRODUCT_CLICKS_SQL = "SELECT * FROM user_visit_action WHERE click_product_id > -1"


def join_city_product(spark: SparkSession, folder: str) -> DataFrame:
    return regions.join_city_product(*_regional(spark, folder))


JOIN_CITY_PRODUCT_SQL = "WITH " + _PRODUCT_CLICKS_CTE + " SELECT * FROM pc"


def area_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return regions.area_product_counts(*_regional(spark, folder))


AREA_PRODUCT_COUNTS_SQL = "WITH " + _PRODUCT_CLICKS_CTE + """
SELECT area, product_name, count(*) AS click_count FROM pc GROUP BY area, product_name"""


def rank_in_area(spark: SparkSession, folder: str) -> DataFrame:
    return regions.rank_in_area(*_regional(spark, folder))


RANK_IN_AREA_SQL = "WITH " + _PRODUCT_CLICKS_CTE + """
SELECT area, product_name, click_count,
       CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank
FROM (SELECT area, product_name, count(*) AS click_count FROM pc GROUP BY area, product_name)"""


def top2_cities_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return regions.top2_cities_per_product(*_regional(spark, folder))


TOP2_CITIES_PER_PRODUCT_SQL = "WITH " + _PRODUCT_CLICKS_CTE + """
SELECT area, product_name,
       CAST(row_number() OVER (PARTITION BY area, product_name
                               ORDER BY click_count DESC, city_name) AS INTEGER) AS city_rank,
       city_name, click_count
FROM (SELECT area, product_name, city_name, count(*) AS click_count FROM pc
      WHERE city_name IS NOT NULL GROUP BY area, product_name, city_name)
QUALIFY city_rank <= 2"""


def city_share_remark(spark: SparkSession, folder: str) -> DataFrame:
    return regions.city_share_remark(*_regional(spark, folder))


CITY_SHARE_REMARK_SQL = "WITH " + _PRODUCT_CLICKS_CTE + ",\n" + _CITY_SUMMARY_CTE + \
    "\nSELECT * FROM remarks"


def area_product_top3(spark: SparkSession, folder: str,
                      params: ReportParams = MARCH_2026) -> DataFrame:
    """Each area's three most clicked product names (ties kept) with city shares."""
    return regions.area_product_top3(*_regional(spark, folder), k=params.top_products)


AREA_PRODUCT_TOP3_SQL = "WITH " + _PRODUCT_CLICKS_CTE + ",\n" + _CITY_SUMMARY_CTE + """
SELECT * FROM remarks QUALIFY rank() OVER (PARTITION BY area ORDER BY click_count DESC) <= 3"""
