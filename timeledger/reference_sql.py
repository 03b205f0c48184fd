"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each constant is a self-contained statement over the saved tables registered as
views under their own names, with the standard report parameters written in:
zone America/Sao_Paulo, period 2026-03-02 to 2026-03-15 (epoch-ms bounds
1772420400000 and 1773629999000), everyone in the first team. The tests run
each statement and the Spark query side by side and compare the rows.
"""

from __future__ import annotations

# Shared steps of the weekly report, as common table expressions.
REPORT_STEPS = r"""
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, entry_pos DESC) AS rn
        FROM time_entries) WHERE rn = 1
),
per AS (
    SELECT * FROM cur
    WHERE TRY_CAST(regexp_extract(start, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
          BETWEEN 1772420400000 AND 1773629999000
),
mem AS (
    SELECT DISTINCT m.user.id AS user_id
    FROM (SELECT unnest(members) AS m FROM teams WHERE team_pos = 0)
    WHERE m.user.id IS NOT NULL
),
sel AS (SELECT * FROM per WHERE "user".id IN (SELECT user_id FROM mem)),
rep AS (
    SELECT *,
        CASE WHEN json_valid(task) AND json_type(task) = 'OBJECT'
             THEN json_extract_string(task, '$.id') END AS _task_id,
        CASE WHEN json_valid(task) AND json_type(task) = 'OBJECT'
             THEN json_extract_string(task, '$.name') END AS _task_name
    FROM sel
),
rep_entries AS (SELECT * FROM rep WHERE task IS NOT NULL AND task <> '0' AND _task_id IS NOT NULL),
flat AS (
    SELECT _task_id AS task_id, _task_name AS task_name, id AS time_id, description AS time_description,
        TRY_CAST(regexp_extract(start, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS start_ms,
        TRY_CAST(regexp_extract("end", '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS end_ms,
        TRY_CAST(regexp_extract(duration, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS time_duration,
        "user".id AS user_id, "user".username AS user_name
    FROM rep_entries
),
refs AS (SELECT DISTINCT task_id FROM flat),
lookups AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT t.lookup_id, t.id, t.name, t.list.id AS list_id, t.list.name AS list_name,
            t.folder.id AS folder_id, t.space.id AS space_id, t.fetched_at,
            row_number() OVER (PARTITION BY t.lookup_id ORDER BY t.fetched_at DESC) AS rn
        FROM tasks t WHERE t.id IS NOT NULL AND t.lookup_id IN (SELECT task_id FROM refs))
    WHERE rn = 1
),
dim AS (SELECT lookup_id, space_id, folder_id, list_id, list_name, id AS task_id FROM lookups),
rows AS (
    SELECT f.time_id, d.lookup_id, f.task_id, f.task_name, f.time_description, f.start_ms, f.end_ms,
        f.time_duration, f.user_id, f.user_name, d.space_id, d.folder_id, d.list_id, d.list_name,
        f.time_duration / 3600000.0 AS hours
    FROM flat f LEFT JOIN dim d ON f.task_id = d.task_id
)
"""

CURRENT_TIME_ENTRIES = r"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, entry_pos DESC) AS rn
    FROM time_entries) WHERE rn = 1
"""

FILTER_PERIOD = REPORT_STEPS + "SELECT * FROM per"
FILTER_ASSIGNEES = REPORT_STEPS + "SELECT * FROM sel"
DROP_BLOCKED = REPORT_STEPS + "SELECT * EXCLUDE (_task_id, _task_name) FROM rep_entries"
COUNT_ENTRIES = REPORT_STEPS + "SELECT count(*)::BIGINT AS n_entries FROM sel"
COUNT_TASKS = REPORT_STEPS + "SELECT count(DISTINCT task_id)::BIGINT AS n_tasks FROM flat"

FLATTEN_ENTRIES = REPORT_STEPS + """
SELECT task_id, task_name, time_id, time_description,
    make_timestamptz(start_ms * 1000) AS time_start,
    make_timestamptz(end_ms * 1000) AS time_end,
    time_duration, user_id, user_name
FROM flat
"""

WITH_HOURS = REPORT_STEPS + "SELECT time_id, time_duration, time_duration / 3600000.0 AS hours FROM flat"

REFERENCED_TASKS = REPORT_STEPS + """
SELECT _task_id AS task_id,
    arg_max(_task_name, {'r': response_id, 'p': entry_pos}) FILTER (WHERE _task_name IS NOT NULL) AS task_name,
    min({'r': response_id, 'p': entry_pos}).r AS first_response_id,
    min({'r': response_id, 'p': entry_pos}).p AS first_entry_pos
FROM rep_entries GROUP BY _task_id
"""

LOOKUP_TASKS = REPORT_STEPS + "SELECT * FROM lookups"
FLATTEN_TASKS = REPORT_STEPS + "SELECT * FROM dim"

ENRICH_ENTRIES = REPORT_STEPS + """
SELECT time_id, lookup_id, task_id, task_name, time_description,
    make_timestamptz(start_ms * 1000) AS time_start, make_timestamptz(end_ms * 1000) AS time_end,
    time_duration, user_id, user_name, space_id, folder_id, list_id, list_name, hours
FROM rows
"""

USER_TOTALS = REPORT_STEPS + """
SELECT user_name, sum(time_duration)::BIGINT AS total_ms, sum(time_duration) / 3600000.0 AS total_hours
FROM rows WHERE user_name IS NOT NULL GROUP BY user_name
"""

PROJECT_HOURS = REPORT_STEPS + """
SELECT user_name, list_name, sum(time_duration) / 3600000.0 AS hours
FROM rows WHERE user_name IS NOT NULL AND list_name IS NOT NULL GROUP BY user_name, list_name
"""

PROJECT_SHARE = REPORT_STEPS + """
, totals AS (SELECT user_name, sum(time_duration) AS total_ms FROM rows WHERE user_name IS NOT NULL GROUP BY user_name),
pairs AS (SELECT user_name, list_name, sum(time_duration) AS ms FROM rows
          WHERE user_name IS NOT NULL AND list_name IS NOT NULL GROUP BY user_name, list_name)
SELECT p.user_name, p.list_name, p.ms / 3600000.0 AS hours,
    CASE WHEN t.total_ms <> 0 THEN p.ms::DOUBLE / t.total_ms END AS share
FROM pairs p JOIN totals t USING (user_name)
"""

TASK_HOURS = REPORT_STEPS + """
SELECT user_name, list_name AS "Project", task_name AS "Task", sum(time_duration) / 3600000.0 AS hours
FROM rows WHERE user_name IS NOT NULL AND list_name IS NOT NULL AND task_name IS NOT NULL
GROUP BY user_name, list_name, task_name
"""

TASK_REPORT_ROWS = TASK_HOURS.replace(
    'SELECT user_name, list_name AS "Project"',
    'SELECT user_name, (row_number() OVER (PARTITION BY user_name ORDER BY list_name COLLATE "C", '
    'task_name COLLATE "C") - 1)::INTEGER AS row_no, list_name AS "Project"',
)

ORDER_REPORT = REPORT_STEPS + """
SELECT row_number() OVER (ORDER BY user_name COLLATE "C", list_name COLLATE "C")::BIGINT AS pos,
    user_name, list_name, hours
FROM (SELECT user_name, list_name, sum(time_duration) / 3600000.0 AS hours
      FROM rows WHERE user_name IS NOT NULL AND list_name IS NOT NULL GROUP BY user_name, list_name)
"""

FIRST_TEAM = """
SELECT team_id, team_name, len(members)::INTEGER AS n_members FROM teams WHERE team_pos = 0
"""

NUMBER_MEMBERS = """
SELECT team_id, (generate_subscripts(members, 1))::INTEGER AS member_no,
    unnest(members).user.id AS user_id, unnest(members).user.username AS username,
    unnest(members).user.email AS email
FROM teams
"""

TEAM_MEMBERS = f"""
SELECT member_no, user_id, username, email FROM ({NUMBER_MEMBERS}) m
WHERE team_id IN (SELECT team_id FROM teams WHERE team_pos = 0)
"""

SELECT_MEMBER = f"SELECT * FROM ({TEAM_MEMBERS}) WHERE member_no = 2"

ASSIGNEE_LIST = """
SELECT team_id, coalesce(array_to_string(list_filter([m.user.id FOR m IN members], lambda x: x IS NOT NULL), ','), '')
    AS assignees
FROM teams
"""

USERNAME_COLLISIONS = f"""
SELECT username, count(DISTINCT user_id)::BIGINT AS n_ids,
    list_sort(list_distinct(list(user_id))) AS user_ids
FROM ({NUMBER_MEMBERS}) m
WHERE username IS NOT NULL AND user_id IS NOT NULL
GROUP BY username HAVING count(DISTINCT user_id) >= 2
"""

REPEATED_ENTRY_IDS = """
SELECT id, count(*)::BIGINT AS n_rows, count(DISTINCT (response_id, entry_pos))::BIGINT AS n_versions,
    count(DISTINCT (task, description, start, "end", duration)) > 1 AS edited,
    min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM time_entries GROUP BY id HAVING count(*) > 1
"""

RUNNING_TIMERS = f"""
SELECT id AS time_id, "user".id AS user_id, "user".username AS user_name,
    TRY_CAST(regexp_extract(start, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS start_ms,
    TRY_CAST(regexp_extract(duration, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS duration_ms,
    fetched_at
FROM ({CURRENT_TIME_ENTRIES}) c WHERE "end" IS NULL
"""

LOAD_TASK_DOCS = """
SELECT lookup_id, id,
    CASE WHEN id IS NOT NULL THEN name END AS name,
    CASE WHEN id IS NOT NULL THEN list.id END AS list_id,
    CASE WHEN id IS NOT NULL THEN list.name END AS list_name,
    CASE WHEN id IS NOT NULL THEN folder.id END AS folder_id,
    CASE WHEN id IS NOT NULL THEN space.id END AS space_id,
    fetched_at, id IS NULL AS failed, err
FROM (SELECT *, row_number() OVER (PARTITION BY lookup_id ORDER BY fetched_at DESC) AS rn FROM tasks)
WHERE rn = 1
"""

# Every current unblocked entry with an integer start, joined to its task's latest document.
PUBLISHED_STEPS = r"""
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, entry_pos DESC) AS rn
        FROM time_entries) WHERE rn = 1
),
ent AS (
    SELECT id AS time_id, team_id, "user".id AS user_id, "user".username AS user_name,
        CASE WHEN json_valid(task) AND json_type(task) = 'OBJECT' THEN json_extract_string(task, '$.id') END AS task_id,
        CASE WHEN json_valid(task) AND json_type(task) = 'OBJECT' THEN json_extract_string(task, '$.name') END AS task_name,
        TRY_CAST(regexp_extract(start, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS start_ms,
        TRY_CAST(regexp_extract(duration, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS time_duration
    FROM cur
),
docs AS (
    SELECT id, list.id AS list_id, list.name AS list_name, folder.id AS folder_id, space.id AS space_id
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, lookup_id ASC) AS rn
          FROM tasks WHERE id IS NOT NULL)
    WHERE rn = 1
),
pub AS (
    SELECT e.time_id, e.team_id, e.user_id, e.user_name, e.task_id, e.task_name, d.list_id, d.list_name,
        d.folder_id, d.space_id, e.start_ms,
        CAST(timezone('America/Sao_Paulo', make_timestamptz(e.start_ms * 1000)) AS DATE) AS local_date,
        e.time_duration, e.time_duration / 3600000.0 AS hours
    FROM ent e LEFT JOIN docs d ON e.task_id = d.id
    WHERE e.task_id IS NOT NULL AND e.start_ms IS NOT NULL
)
"""

PUBLISH_ENRICHED_ENTRIES = PUBLISHED_STEPS + "SELECT * FROM pub"

WEEKLY_PROJECT_HOURS = PUBLISHED_STEPS + """
SELECT CAST(date_trunc('week', local_date) AS DATE) AS week_start, user_name, list_name,
    sum(time_duration) / 3600000.0 AS hours, count(*)::BIGINT AS n_entries
FROM pub WHERE user_name IS NOT NULL AND list_name IS NOT NULL
GROUP BY 1, 2, 3
"""

TEAM_PROJECT_TOTALS = PUBLISHED_STEPS + """
SELECT team_id, list_name, sum(time_duration) / 3600000.0 AS hours,
    count(DISTINCT user_id)::BIGINT AS n_users, count(*)::BIGINT AS n_entries
FROM pub WHERE list_name IS NOT NULL GROUP BY team_id, list_name
"""

UNMATCHED_ENTRY_HOURS = PUBLISHED_STEPS + """
SELECT user_id, min(user_name) AS user_name, count(*)::BIGINT AS n_entries,
    sum(time_duration) / 3600000.0 AS hours, count(DISTINCT task_id)::BIGINT AS n_tasks
FROM pub WHERE list_name IS NULL GROUP BY user_id
"""

QUARANTINE_BAD_ENTRIES = r"""
WITH parsed AS (
    SELECT response_id, entry_pos, id, task, "end", "user",
        TRY_CAST(regexp_extract(start, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS s,
        TRY_CAST(regexp_extract("end", '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS e,
        TRY_CAST(regexp_extract(duration, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS d,
        coalesce(json_valid(task) AND json_type(task) = 'OBJECT'
                 AND json_extract_string(task, '$.id') IS NOT NULL, false) AS task_object
    FROM time_entries
),
checked AS (
    SELECT response_id, entry_pos, id, list_sort(list_filter([
        CASE WHEN s IS NULL THEN 'bad_start' END,
        CASE WHEN d IS NULL THEN 'bad_duration' END,
        CASE WHEN "end" IS NOT NULL AND e IS NULL THEN 'bad_end' END,
        CASE WHEN "end" IS NULL THEN 'running' END,
        CASE WHEN d < 0 THEN 'negative_duration' END,
        CASE WHEN e::HUGEINT - s::HUGEINT <> d THEN 'duration_mismatch' END,
        CASE WHEN task IS NULL THEN 'no_task' END,
        CASE WHEN task IS NOT NULL AND task <> '0' AND NOT task_object THEN 'bad_task' END,
        CASE WHEN "user" IS NULL OR "user".id IS NULL THEN 'no_user' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM parsed
)
SELECT DISTINCT ON (response_id, entry_pos) response_id, entry_pos, id, reasons
FROM checked WHERE len(reasons) > 0
"""

LOCALIZE_TIMES = REPORT_STEPS + """
SELECT time_id,
    timezone('America/Sao_Paulo', make_timestamptz(start_ms * 1000)) AS start_local,
    timezone('America/Sao_Paulo', make_timestamptz(end_ms * 1000)) AS end_local,
    CAST(timezone('America/Sao_Paulo', make_timestamptz(start_ms * 1000)) AS DATE) AS local_date
FROM flat
"""

# Report rows with a project, plus a zero-hour row per user and day of the period.
PADDED_STEPS = REPORT_STEPS + """
, users AS (SELECT DISTINCT user_name FROM rows WHERE user_name IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-02', DATE '2026-03-16', INTERVAL 1 DAY) t(d)),
padded AS (
    SELECT user_name, list_name, make_timestamptz(start_ms * 1000) AS time_start, time_duration, false AS is_padding
    FROM rows WHERE user_name IS NOT NULL AND list_name IS NOT NULL
    UNION ALL
    SELECT u.user_name, NULL, make_timestamptz(year(d.day), month(d.day), day(d.day), 0, 0, 0, 'America/Sao_Paulo'),
        0, true
    FROM users u, days d
)
"""

PAD_ENTRIES = PADDED_STEPS + """
SELECT user_name, list_name, time_start, time_duration / 3600000.0 AS hours, is_padding FROM padded
"""

TIMESHEET_BY_INSTANT = PADDED_STEPS + """
SELECT user_name, list_name, time_start AS slot, sum(time_duration) / 3600000.0 AS hours,
    grouping(list_name) = 1 AS all_projects, grouping(time_start) = 1 AS all_slots
FROM padded
GROUP BY GROUPING SETS ((user_name, list_name, time_start), (user_name, list_name), (user_name, time_start), (user_name))
HAVING grouping(list_name) = 1 OR list_name IS NOT NULL
"""

DAILY_TIMESHEET = PADDED_STEPS + """
SELECT user_name, list_name, day, sum(time_duration) / 3600000.0 AS hours,
    grouping(list_name) = 1 AS all_projects, grouping(day) = 1 AS all_days
FROM (SELECT *, CAST(timezone('America/Sao_Paulo', time_start) AS DATE) AS day FROM padded)
GROUP BY GROUPING SETS ((user_name, list_name, day), (user_name, list_name), (user_name, day), (user_name))
HAVING grouping(list_name) = 1 OR list_name IS NOT NULL
"""

ORDER_TIMESHEET = f"""
SELECT row_number() OVER (ORDER BY user_name COLLATE "C", all_projects, list_name COLLATE "C", all_days, day)::BIGINT
    AS pos, user_name, list_name, day, hours, all_projects, all_days
FROM ({DAILY_TIMESHEET}) g
"""

BLANK_CELLS = f"""
WITH grid AS ({DAILY_TIMESHEET}),
line AS (
    SELECT DISTINCT user_name, list_name, false AS all_projects FROM grid WHERE NOT all_projects
    UNION ALL
    SELECT DISTINCT user_name, NULL, true FROM grid WHERE all_projects
),
col AS (
    SELECT CAST(d AS DATE) AS day, false AS all_days
    FROM range(DATE '2026-03-02', DATE '2026-03-16', INTERVAL 1 DAY) t(d)
    UNION ALL SELECT NULL, true
)
SELECT l.user_name, l.list_name, l.all_projects, c.day, c.all_days,
    CASE WHEN g.user_name IS NULL OR g.hours IS NULL THEN '' ELSE CAST(g.hours AS VARCHAR) END AS cell
FROM line l CROSS JOIN col c
LEFT JOIN grid g ON g.user_name = l.user_name AND g.list_name IS NOT DISTINCT FROM l.list_name
    AND g.all_projects = l.all_projects AND g.day IS NOT DISTINCT FROM c.day AND g.all_days = c.all_days
"""

SUMMARY_LINES = f"""
SELECT user_name, list_name, upper(user_name) AS header,
    '### ' || CASE WHEN length(list_name) < 20 THEN rpad(list_name, 20, ' ') ELSE list_name END
    || ' | ' || CASE WHEN length(h) < 4 THEN lpad(h, 4, ' ') ELSE h END
    || ' hrs | ' || CASE WHEN length(p) < 6 THEN lpad(p, 6, ' ') ELSE p END AS line
FROM (SELECT *, coalesce(printf('%.1f', hours), 'nan') AS h, coalesce(printf('%.2f', share * 100.0), 'nan') || '%' AS p
      FROM ({PROJECT_SHARE}) s0) s
"""

REPORT_FILE_NAMES = REPORT_STEPS + """
SELECT u.user_name, l.lang,
    u.user_name || ' - ' || CASE WHEN l.lang = 'en' THEN 'tasks' ELSE 'tarefas' END || ' Mar 02 - Mar 15.csv' AS tasks_file,
    u.user_name || ' - timesheet Mar 02 - Mar 15.csv' AS timesheet_file
FROM (SELECT DISTINCT user_name FROM rows WHERE user_name IS NOT NULL) u
CROSS JOIN (VALUES ('pt'), ('en')) l(lang)
"""

WRITE_ENTRIES_SNAPSHOT = REPORT_STEPS + """
SELECT id, task, description, start, "end", duration, "user" FROM sel
"""

WRITE_TASKS_SNAPSHOT = REPORT_STEPS + """
SELECT lookup_id, id, list_id, list_name, folder_id, space_id FROM lookups
"""

EXPORT_TASK_REPORTS = TASK_REPORT_ROWS

# Each request's period days and bounds in its own zone; an empty end means 2026-07-06.
REQUEST_PERIODS = r"""
WITH parts AS (
    SELECT request_id, tz,
        regexp_replace(start_date, '^\s+|\s+$', '', 'g') AS s_txt,
        regexp_replace(end_date, '^\s+|\s+$', '', 'g') AS e_txt
    FROM report_requests
),
days AS (
    SELECT request_id, tz,
        TRY_CAST(regexp_extract(s_txt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-'
            || lpad(regexp_extract(s_txt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-'
            || lpad(regexp_extract(s_txt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) AS start_day,
        CASE WHEN e_txt = '' THEN DATE '2026-07-06' ELSE
        TRY_CAST(regexp_extract(e_txt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-'
            || lpad(regexp_extract(e_txt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-'
            || lpad(regexp_extract(e_txt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END AS end_day
    FROM parts
),
bounds AS (
    SELECT request_id, tz, start_day, end_day,
        epoch_ms(make_timestamptz(year(start_day), month(start_day), day(start_day), 0, 0, 0, tz)) AS start_ms,
        epoch_ms(make_timestamptz(year(end_day), month(end_day), day(end_day), 23, 59, 59, tz)) AS end_ms
    FROM days
)
"""

PERIOD_BOUNDS = REQUEST_PERIODS + "SELECT request_id, start_day, end_day, start_ms, end_ms FROM bounds"

PERIOD_LABELS = REQUEST_PERIODS + """
SELECT request_id,
    strftime(CAST(timezone(tz, make_timestamptz(start_ms * 1000)) AS DATE), '%b %d') AS start_label,
    strftime(CAST(timezone(tz, make_timestamptz(end_ms * 1000)) AS DATE), '%b %d') AS end_label,
    strftime(CAST(timezone(tz, make_timestamptz(end_ms * 1000)) AS DATE), '%Y-%m-%d') AS end_text
FROM bounds WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL
"""

DATE_SPINE = REQUEST_PERIODS + """
SELECT request_id, CAST(d AS DATE) AS day,
    make_timestamptz(year(CAST(d AS DATE)), month(CAST(d AS DATE)), day(CAST(d AS DATE)), 0, 0, 0, tz) AS midnight
FROM bounds, LATERAL (SELECT unnest(generate_series(start_day, end_day, INTERVAL 1 DAY)) AS d) g
WHERE start_day <= end_day
"""

USER_DIRECTORY = f"""
WITH m AS (
    SELECT t.team_pos, n.* FROM ({NUMBER_MEMBERS}) n JOIN teams t USING (team_id)
)
SELECT user_id,
    arg_min(username, {{'p': team_pos, 'n': member_no}}) AS username,
    lower(regexp_replace(arg_min(email, {{'p': team_pos, 'n': member_no}}), '^\\s+|\\s+$', '', 'g')) AS email_norm,
    list_sort(list_distinct(list(team_id))) AS team_ids,
    count(DISTINCT team_id)::INTEGER AS n_teams
FROM m WHERE user_id IS NOT NULL GROUP BY user_id
"""

MISSING_TIMESHEET_DAYS = CURRENT_TIME_ENTRIES.replace("SELECT * EXCLUDE (rn) FROM (", "WITH cur AS (SELECT * EXCLUDE (rn) FROM (", 1) + f"""),
members AS (
    SELECT user_id, arg_min(username, member_no) AS username FROM ({TEAM_MEMBERS}) tm
    WHERE user_id IS NOT NULL GROUP BY user_id
),
days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-02', DATE '2026-03-16', INTERVAL 1 DAY) t(d)
    WHERE dayofweek(CAST(d AS DATE)) BETWEEN 1 AND 5
),
logged AS (
    SELECT DISTINCT "user".id AS user_id,
        CAST(timezone('America/Sao_Paulo', make_timestamptz(
            TRY_CAST(regexp_extract(start, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) * 1000)) AS DATE) AS day
    FROM cur WHERE TRY_CAST(regexp_extract(start, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) IS NOT NULL
)
SELECT m.user_id, m.username, d.day FROM members m CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.user_id = m.user_id AND l.day = d.day)
"""

# Integer fields of every saved entry version.
ENTRY_VERSIONS = r"""
WITH v AS (
    SELECT id, task, fetched_at, response_id, entry_pos, team_id, "user".id AS user_id,
        TRY_CAST(regexp_extract(start, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS s,
        TRY_CAST(regexp_extract(duration, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS d
    FROM time_entries
),
cur AS (
    SELECT * FROM v QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, entry_pos DESC) = 1
)
"""

WEEKLY_RESTATEMENTS = ENTRY_VERSIONS + """
, vw AS (
    SELECT *, CAST(date_trunc('week', CAST(timezone('America/Sao_Paulo', make_timestamptz(s * 1000)) AS DATE)) AS DATE) AS wk
    FROM v
),
weeks AS (SELECT DISTINCT wk FROM vw WHERE wk IS NOT NULL),
seen AS (
    SELECT w.wk AS report_week, x.* FROM weeks w JOIN vw x
        ON epoch_ms(x.fetched_at) < epoch_ms(CAST(w.wk + INTERVAL 14 DAY AS TIMESTAMP))
    QUALIFY row_number() OVER (
        PARTITION BY w.wk, x.id ORDER BY x.fetched_at DESC, x.response_id DESC, x.entry_pos DESC) = 1
),
reported AS (
    SELECT user_id, report_week AS week_start, sum(d) AS ms FROM seen
    WHERE wk = report_week AND user_id IS NOT NULL AND s IS NOT NULL GROUP BY 1, 2
),
final AS (
    SELECT user_id,
        CAST(date_trunc('week', CAST(timezone('America/Sao_Paulo', make_timestamptz(s * 1000)) AS DATE)) AS DATE) AS week_start,
        sum(d) AS ms
    FROM cur WHERE user_id IS NOT NULL AND s IS NOT NULL
    GROUP BY 1, 2
)
SELECT coalesce(r.user_id, f.user_id) AS user_id, coalesce(r.week_start, f.week_start) AS week_start,
    coalesce(r.ms, 0)::BIGINT AS reported_ms, coalesce(f.ms, 0)::BIGINT AS final_ms
FROM reported r FULL JOIN final f ON r.user_id = f.user_id AND r.week_start = f.week_start
WHERE coalesce(r.ms, 0) <> coalesce(f.ms, 0)
"""

OVERLAPPING_USER_ENTRIES = ENTRY_VERSIONS + """
, iv AS (
    SELECT id, user_id, s, s::HUGEINT + d AS e FROM cur
    WHERE user_id IS NOT NULL AND s IS NOT NULL AND d > 0
)
SELECT a.user_id, a.id AS time_id_a, b.id AS time_id_b, (least(a.e, b.e) - greatest(a.s, b.s))::BIGINT AS overlap_ms
FROM iv a JOIN iv b ON a.user_id = b.user_id AND a.id < b.id
WHERE least(a.e, b.e) - greatest(a.s, b.s) >= 1
"""

ENTRIES_ASOF_TASK_LIST = ENTRY_VERSIONS + """
, e AS (
    SELECT id AS time_id, json_extract_string(task, '$.id') AS task_id, fetched_at FROM cur
    WHERE json_valid(task) AND json_type(task) = 'OBJECT' AND json_extract_string(task, '$.id') IS NOT NULL
),
docs AS (
    SELECT DISTINCT id, lookup_id, fetched_at, list.id AS list_id, list.name AS list_name
    FROM tasks WHERE id IS NOT NULL
),
m AS (
    SELECT e.*, docs.fetched_at AS doc_fetched_at, docs.list_id, docs.list_name,
        row_number() OVER (PARTITION BY e.time_id ORDER BY docs.fetched_at DESC, docs.lookup_id ASC) AS rn
    FROM e LEFT JOIN docs ON docs.id = e.task_id AND docs.fetched_at <= e.fetched_at
)
SELECT time_id, task_id, fetched_at, doc_fetched_at, list_id, list_name FROM m WHERE rn = 1
"""

TASK_REDIRECTS = f"""
WITH RECURSIVE docs AS ({LOAD_TASK_DOCS}),
edges AS (SELECT lookup_id AS src, id AS dst FROM docs WHERE NOT failed AND id <> lookup_id),
walk(start_id, cur, hops, visited) AS (
    SELECT src, dst, 1, [src, dst] FROM edges
    UNION ALL
    SELECT w.start_id, e.dst, w.hops + 1, list_append(w.visited, e.dst)
    FROM walk w JOIN edges e ON e.src = w.cur
    WHERE NOT list_contains(w.visited, e.dst)
),
ends AS (SELECT start_id, cur, hops FROM walk WHERE cur NOT IN (SELECT src FROM edges))
SELECT e.src AS lookup_id, ends.cur AS final_id, ends.hops::INTEGER AS hops
FROM edges e LEFT JOIN ends ON ends.start_id = e.src
"""

ENTRY_QUALITY_SUMMARY = QUARANTINE_BAD_ENTRIES.replace(
    "SELECT response_id, entry_pos, id, task,", "SELECT response_id, entry_pos, id, team_id, task,"
).replace(
    "SELECT response_id, entry_pos, id, list_sort(", "SELECT response_id, entry_pos, id, team_id, list_sort("
).replace(
    """SELECT DISTINCT ON (response_id, entry_pos) response_id, entry_pos, id, reasons
FROM checked WHERE len(reasons) > 0""",
    """SELECT team_id, reason, count(DISTINCT (response_id, entry_pos))::BIGINT AS n_rows
FROM (SELECT team_id, response_id, entry_pos, unnest(reasons) AS reason FROM checked)
GROUP BY team_id, reason""",
)

INGEST_ENTRY_RESPONSES = r"""
WITH good AS (
    SELECT response_id, team_id, fetched_at, body FROM entry_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
),
el AS (
    SELECT response_id, team_id, fetched_at, i::INTEGER AS entry_pos, json_extract(body, '$.data[' || i || ']') AS e
    FROM good, range(CAST(json_array_length(body, '$.data') AS BIGINT)) t(i)
),
f AS (
    SELECT *, coalesce(json_extract_string(e, '$.task') = '0', false) AS blocked FROM el
)
SELECT response_id, entry_pos,
    json_extract_string(e, '$.id') AS id,
    CASE WHEN NOT blocked THEN json_extract_string(e, '$.task.id') END AS task_id,
    CASE WHEN NOT blocked THEN json_extract_string(e, '$.task.name') END AS task_name,
    blocked AS task_blocked,
    json_extract_string(e, '$.description') AS description,
    TRY_CAST(regexp_extract(json_extract_string(e, '$.start'), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS start_ms,
    TRY_CAST(regexp_extract(json_extract_string(e, '$.end'), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS end_ms,
    TRY_CAST(regexp_extract(json_extract_string(e, '$.duration'), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS duration_ms,
    json_extract_string(e, '$.user.id') AS user_id,
    json_extract_string(e, '$.user.username') AS user_name,
    CASE lower(trim(json_extract_string(e, '$.billable'))) WHEN 'true' THEN true WHEN 'false' THEN false END AS billable,
    team_id, fetched_at
FROM f
"""

UPSERT_TIME_ENTRIES = f"""
WITH saved AS (
    SELECT id, 'saved' AS source, fetched_at, response_id, entry_pos,
        TRY_CAST(regexp_extract(start, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS start_ms,
        TRY_CAST(regexp_extract(duration, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS duration_ms,
        "user".id AS user_id,
        CASE WHEN json_valid(task) AND json_type(task) = 'OBJECT' THEN json_extract_string(task, '$.id') END AS task_id
    FROM time_entries
),
resp AS (
    SELECT id, 'response' AS source, fetched_at, response_id, entry_pos, start_ms, duration_ms, user_id, task_id
    FROM ({INGEST_ENTRY_RESPONSES}) i WHERE id IS NOT NULL
),
candidates AS (SELECT * FROM saved UNION ALL SELECT * FROM resp)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, entry_pos DESC) = 1
"""


def _keyed_share(selected_cte: str, key: str) -> str:
    """Project shares per ``key`` from a CTE text defining ``sel`` (key plus entry columns)."""
    return selected_cte + f"""
, rep AS (
    SELECT *,
        CASE WHEN json_valid(task) AND json_type(task) = 'OBJECT' THEN json_extract_string(task, '$.id') END AS _task_id,
        CASE WHEN json_valid(task) AND json_type(task) = 'OBJECT' THEN json_extract_string(task, '$.name') END AS _task_name
    FROM sel
),
flat AS (
    SELECT {key}, _task_id AS task_id, _task_name AS task_name, "user".username AS user_name,
        TRY_CAST(regexp_extract(duration, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS time_duration
    FROM rep WHERE task IS NOT NULL AND task <> '0' AND _task_id IS NOT NULL
),
refs AS (SELECT DISTINCT {key}, task_id FROM flat),
latest AS (
    SELECT lookup_id, id, list.name AS list_name FROM tasks WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY fetched_at DESC) = 1
),
dim AS (SELECT r.{key}, l.id AS doc_id, l.list_name FROM refs r JOIN latest l ON l.lookup_id = r.task_id),
rows AS (
    SELECT f.*, d.list_name FROM flat f LEFT JOIN dim d ON d.{key} = f.{key} AND d.doc_id = f.task_id
),
totals AS (SELECT {key}, user_name, sum(time_duration) AS total FROM rows WHERE user_name IS NOT NULL GROUP BY 1, 2),
pairs AS (
    SELECT {key}, user_name, list_name, sum(time_duration) AS ms FROM rows
    WHERE user_name IS NOT NULL AND list_name IS NOT NULL GROUP BY 1, 2, 3
)
SELECT p.{key}, p.user_name, p.list_name, p.ms / 3600000.0 AS hours,
    CASE WHEN t.total <> 0 THEN p.ms::DOUBLE / t.total END AS share
FROM pairs p JOIN totals t ON t.{key} = p.{key} AND t.user_name = p.user_name
"""


CURRENT_ENTRIES_CTE = r"""
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, entry_pos DESC) AS rn
        FROM time_entries) WHERE rn = 1
)"""

PROJECT_SHARE_ALL_TEAMS = _keyed_share(
    "WITH" + CURRENT_ENTRIES_CTE + r""",
team_users AS (
    SELECT DISTINCT team_id AS sel_team, m.user.id AS user_id
    FROM (SELECT team_id, unnest(members) AS m FROM teams) WHERE m.user.id IS NOT NULL
),
sel AS (
    SELECT tu.sel_team, c.* FROM cur c JOIN team_users tu ON c."user".id = tu.user_id
    WHERE TRY_CAST(regexp_extract(c.start, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
          BETWEEN 1772420400000 AND 1773629999000
)""",
    "sel_team",
).replace("SELECT p.sel_team, p.user_name", "SELECT p.sel_team AS team_id, p.user_name")

REPORT_REQUESTS_BATCH = _keyed_share(
    REQUEST_PERIODS + "," + CURRENT_ENTRIES_CTE + f""",
req AS (
    SELECT r.request_id, coalesce(r.team_id, (SELECT min(team_id) FROM teams WHERE team_pos = 0)) AS team,
        r.member_no, b.start_ms, b.end_ms
    FROM report_requests r JOIN bounds b USING (request_id)
    WHERE (r.member_no IS NULL OR r.member_no >= 1) AND b.start_ms IS NOT NULL AND b.end_ms IS NOT NULL
),
sel_users AS (
    SELECT DISTINCT q.request_id, ro.user_id, q.start_ms, q.end_ms
    FROM req q JOIN ({NUMBER_MEMBERS}) ro
        ON ro.team_id = q.team AND (q.member_no IS NULL OR ro.member_no = q.member_no)
    WHERE ro.user_id IS NOT NULL
),
sel AS (
    SELECT su.request_id, c.* FROM cur c JOIN sel_users su ON c."user".id = su.user_id
    WHERE TRY_CAST(regexp_extract(c.start, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) BETWEEN su.start_ms AND su.end_ms
)""",
    "request_id",
)

STREAM_DAILY_USER_HOURS = ENTRY_VERSIONS + """
SELECT user_id, CAST(timezone('America/Sao_Paulo', make_timestamptz(s * 1000)) AS DATE) AS local_date,
    sum(d)::BIGINT AS total_ms, count(*)::BIGINT AS n_entries
FROM cur WHERE user_id IS NOT NULL AND s IS NOT NULL AND d IS NOT NULL
GROUP BY 1, 2
"""

EXPORT_DAILY_TIMESHEETS = f"""
WITH cells AS ({BLANK_CELLS}),
lines AS (
    SELECT DISTINCT user_name, list_name, all_projects FROM cells
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY all_projects, list_name COLLATE "C")::INTEGER AS line_no
    FROM lines
)
SELECT c.user_name, n.line_no, CASE WHEN c.all_projects THEN 'Total' ELSE c.list_name END AS label,
    CASE WHEN c.all_days THEN 'Total' ELSE strftime(c.day, '%Y-%m-%d') END AS "column", c.cell
FROM cells c JOIN numbered n ON n.user_name = c.user_name AND n.all_projects = c.all_projects
    AND n.list_name IS NOT DISTINCT FROM c.list_name
"""

TIMESHEET_REPORT_JOB = REPORT_STEPS + """
, users AS (SELECT DISTINCT user_name FROM rows WHERE user_name IS NOT NULL),
task_lines AS (
    SELECT user_name, count(DISTINCT (list_name, task_name)) AS n FROM rows
    WHERE user_name IS NOT NULL AND list_name IS NOT NULL AND task_name IS NOT NULL GROUP BY user_name
),
projects AS (
    SELECT user_name, count(DISTINCT list_name) AS n FROM rows
    WHERE user_name IS NOT NULL AND list_name IS NOT NULL GROUP BY user_name
)
SELECT u.user_name, 'tarefas' AS kind, u.user_name || ' - tarefas Mar 02 - Mar 15.csv' AS file_name,
    coalesce(t.n, 0)::BIGINT AS n_rows
FROM users u LEFT JOIN task_lines t USING (user_name)
UNION ALL
SELECT u.user_name, 'timesheet', u.user_name || ' - timesheet Mar 02 - Mar 15.csv', (coalesce(p.n, 0) + 1)::BIGINT
FROM users u LEFT JOIN projects p USING (user_name)
"""

REPORT_REQUEST_STATUS = REQUEST_PERIODS + f"""
SELECT r.request_id,
    CASE WHEN coalesce(r.member_no < 1, false) OR b.start_ms IS NULL OR b.end_ms IS NULL THEN 'invalid'
         WHEN r.request_id IN (SELECT request_id FROM ({REPORT_REQUESTS_BATCH}) shares) THEN 'done'
         ELSE 'empty' END AS status
FROM report_requests r JOIN bounds b USING (request_id)
"""

BILLABLE_PROJECT_HOURS = ENTRY_VERSIONS.replace(
    "SELECT id, task, fetched_at, response_id, entry_pos, team_id,",
    "SELECT id, task, billable, fetched_at, response_id, entry_pos, team_id,",
) + """
, docs AS (
    SELECT id, list.name AS list_name
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, lookup_id ASC) AS rn
          FROM tasks WHERE id IS NOT NULL)
    WHERE rn = 1
),
e AS (
    SELECT json_extract_string(task, '$.id') AS task_id, s, d, billable FROM cur
    WHERE json_valid(task) AND json_type(task) = 'OBJECT' AND json_extract_string(task, '$.id') IS NOT NULL
        AND s IS NOT NULL
)
SELECT CAST(date_trunc('week', CAST(timezone('America/Sao_Paulo', make_timestamptz(e.s * 1000)) AS DATE)) AS DATE)
        AS week_start,
    docs.list_name,
    coalesce(sum(d) FILTER (WHERE billable), 0) / 3600000.0 AS billable_hours,
    coalesce(sum(d) FILTER (WHERE NOT billable), 0) / 3600000.0 AS non_billable_hours,
    coalesce(sum(d) FILTER (WHERE billable IS NULL), 0) / 3600000.0 AS unflagged_hours
FROM e JOIN docs ON docs.id = e.task_id
WHERE docs.list_name IS NOT NULL
GROUP BY 1, 2
"""

REPLAY_SAVED_REPORT = REPORT_STEPS + f"""
, numbers AS (SELECT user_id, min(member_no) AS member_no FROM ({TEAM_MEMBERS}) m WHERE user_id IS NOT NULL GROUP BY 1)
SELECT r.time_id, r.lookup_id, n.member_no, r.user_name, r.task_name, l.name AS doc_name, r.list_name, r.hours
FROM rows r LEFT JOIN lookups l ON l.lookup_id = r.lookup_id LEFT JOIN numbers n ON n.user_id = r.user_id
"""

# Every response with the users and the span that it asked for.
REQUESTED_SPANS = r"""
WITH parsed AS (
    SELECT team_id, fetched_at,
        CASE WHEN status = 200 AND json_valid(body) THEN coalesce(json_type(body, '$.data') = 'ARRAY', false) ELSE false END AS good,
        TRY_CAST(regexp_extract(regexp_extract(query, '(^|&)start_date=([^&]*)', 2), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS s,
        TRY_CAST(regexp_extract(regexp_extract(query, '(^|&)end_date=([^&]*)', 2), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS e,
        unnest(list_distinct(string_split(regexp_extract(query, '(^|&)assignee=([^&]*)', 2), ','))) AS user_id
    FROM entry_responses
),
spans AS (SELECT * FROM parsed WHERE user_id <> '' AND s <= e)
"""

PLAN_REFETCHES = REQUESTED_SPANS + """
, cuts AS (SELECT team_id, user_id, s AS p FROM spans UNION SELECT team_id, user_id, e + 1 FROM spans),
pieces AS (SELECT *, lead(p) OVER (PARTITION BY team_id, user_id ORDER BY p) AS q FROM cuts),
missing AS (
    SELECT c.team_id, c.user_id, c.p, c.q FROM pieces c JOIN spans x
        ON x.team_id = c.team_id AND x.user_id = c.user_id AND x.s <= c.p AND c.p <= x.e
    WHERE c.q IS NOT NULL GROUP BY ALL
    HAVING max(x.fetched_at) FILTER (WHERE NOT x.good) > coalesce(max(x.fetched_at) FILTER (WHERE x.good), '-infinity'::TIMESTAMPTZ)
),
marked AS (SELECT *, coalesce(lag(q) OVER w < p, true)::INT AS apart FROM missing WINDOW w AS (PARTITION BY team_id, user_id ORDER BY p)),
runs AS (SELECT *, sum(apart) OVER (PARTITION BY team_id, user_id ORDER BY p) AS run FROM marked)
SELECT team_id, user_id, min(p) AS start_ms, max(q) - 1 AS end_ms FROM runs GROUP BY team_id, user_id, run
"""

TASK_PROJECT_HISTORY = """
WITH versions AS (
    SELECT DISTINCT ON (id, fetched_at) id, fetched_at, name, list.id AS list_id, list.name AS list_name
    FROM tasks WHERE id IS NOT NULL ORDER BY id, fetched_at, lookup_id COLLATE "C"
),
marked AS (
    SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
        OR list_id IS DISTINCT FROM lag(list_id) OVER w OR list_name IS DISTINCT FROM lag(list_name) OVER w AS changed
    FROM versions WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
)
SELECT id AS task_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to,
    name AS task_name, list_id, list_name
FROM marked WHERE changed
"""

COMPACT_LANDED_RESPONSES = f"""
SELECT 'landed' AS table_name, id, response_id, entry_pos, fetched_at, start_ms, duration_ms, user_id, task_id FROM ({INGEST_ENTRY_RESPONSES}) l
UNION ALL
SELECT 'merged', id, response_id, entry_pos, fetched_at, start_ms, duration_ms, user_id, task_id FROM ({UPSERT_TIME_ENTRIES}) m
"""

REFRESH_DASHBOARD_HOURS = PUBLISHED_STEPS + f"""
, candidates AS (
    SELECT id, fetched_at, response_id, entry_pos, "user".username AS user_name,
        CASE WHEN json_valid(task) AND json_type(task) = 'OBJECT' THEN json_extract_string(task, '$.id') END AS task_id,
        TRY_CAST(regexp_extract(start, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS start_ms,
        TRY_CAST(regexp_extract(duration, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS duration_ms
    FROM time_entries
    UNION ALL
    SELECT id, fetched_at, response_id, entry_pos, user_name, task_id, start_ms, duration_ms
    FROM ({INGEST_ENTRY_RESPONSES}) i WHERE id IS NOT NULL
),
merged AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, entry_pos DESC) = 1
),
after AS (
    SELECT CAST(date_trunc('week', CAST(timezone('America/Sao_Paulo', make_timestamptz(start_ms * 1000)) AS DATE)) AS DATE) AS week_start,
        user_name, list_name, coalesce(sum(duration_ms), 0) AS ms, count(*) AS n
    FROM merged m JOIN docs d ON d.id = m.task_id
    WHERE start_ms IS NOT NULL AND user_name IS NOT NULL AND list_name IS NOT NULL GROUP BY 1, 2, 3
),
before AS (
    SELECT CAST(date_trunc('week', local_date) AS DATE) AS week_start, user_name, list_name,
        coalesce(sum(time_duration), 0) AS ms, count(*) AS n
    FROM pub WHERE user_name IS NOT NULL AND list_name IS NOT NULL GROUP BY 1, 2, 3
)
SELECT week_start, user_name, list_name, coalesce(b.ms, 0) / 3600000.0 AS hours_before, coalesce(a.ms, 0) / 3600000.0 AS hours_after,
    coalesce(b.n, 0)::BIGINT AS n_before, coalesce(a.n, 0)::BIGINT AS n_after
FROM before b FULL JOIN after a USING (week_start, user_name, list_name)
WHERE coalesce(a.ms, 0) <> coalesce(b.ms, 0) OR coalesce(a.n, 0) <> coalesce(b.n, 0)
"""

EXPORT_INSTANT_TIMESHEETS_CELLS = f"""
WITH grid AS ({TIMESHEET_BY_INSTANT}),
lines AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY all_projects, list_name COLLATE "C")::INTEGER AS line_no
    FROM (SELECT DISTINCT user_name, list_name, all_projects FROM grid)),
columns AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY all_slots, slot)::INTEGER AS column_no
    FROM (SELECT DISTINCT user_name, slot, all_slots FROM grid WHERE all_projects))
SELECT g.user_name, l.line_no, c.column_no, CASE WHEN g.all_projects THEN 'Total' ELSE g.list_name END AS label,
    CASE WHEN g.all_slots THEN 'Total' ELSE strftime(timezone('America/Sao_Paulo', g.slot), '%Y-%m-%d %H:%M:%S')
        || CASE WHEN epoch_us(g.slot) % 1000000 = 0 THEN '' ELSE '.' || lpad((epoch_us(g.slot) % 1000000)::VARCHAR, 6, '0') END || '-03:00' END AS slot,
    g.hours
FROM grid g JOIN lines l ON l.user_name = g.user_name AND l.all_projects = g.all_projects AND l.list_name IS NOT DISTINCT FROM g.list_name
JOIN columns c ON c.user_name = g.user_name AND c.all_slots = g.all_slots AND c.slot IS NOT DISTINCT FROM g.slot
WHERE g.hours IS NOT NULL
"""

# The manifest of all requests' report files, without the paths, which differ from run to run.
REPORT_REQUEST_FILES = REPORT_REQUESTS_BATCH.split("totals AS (")[0] + """
counts AS (
    SELECT request_id, user_name,
        count(DISTINCT (list_name, task_name)) FILTER (WHERE list_name IS NOT NULL AND task_name IS NOT NULL) AS tasks,
        count(DISTINCT list_name) + 1 AS projects
    FROM rows WHERE user_name IS NOT NULL GROUP BY 1, 2
),
files AS (
    SELECT c.request_id, user_name, CASE lang WHEN 'pt' THEN 'tarefas' ELSE 'tasks' END AS kind, tasks AS n_rows
    FROM counts c JOIN report_requests r USING (request_id)
    UNION ALL
    SELECT request_id, user_name, 'timesheet', projects FROM counts
)
SELECT f.request_id, user_name, kind, user_name || ' - ' || kind || ' '
    || strftime(CAST(timezone(tz, make_timestamptz(start_ms * 1000)) AS DATE), '%b %d') || ' - '
    || strftime(CAST(timezone(tz, make_timestamptz(end_ms * 1000)) AS DATE), '%b %d') || '.csv' AS file_name, n_rows::BIGINT AS n_rows
FROM files f JOIN bounds USING (request_id)
"""

# Every known entry tested against all entries of the same user's other tasks.
SUGGEST_ENTRY_PROJECT_ACCURACY = PUBLISHED_STEPS + """
, cases AS (
    SELECT user_id, task_id, task_name, d.list_name, sum(time_duration) FILTER (WHERE time_duration > 0) AS ms,
        count(*) FILTER (WHERE start_ms IS NOT NULL) AS n
    FROM ent e JOIN docs d ON d.id = e.task_id WHERE user_id IS NOT NULL AND d.list_name IS NOT NULL GROUP BY ALL
),
others AS (
    SELECT c.user_id, c.task_id, c.task_name, o.list_name, sum(o.ms) AS ms, sum(o.n) AS n,
        sum(o.ms) FILTER (WHERE o.task_name = c.task_name) AS name_ms
    FROM cases c JOIN cases o ON o.user_id = c.user_id AND o.task_id <> c.task_id GROUP BY ALL
),
guesses AS (
    SELECT user_id, task_id, task_name,
        first(list_name ORDER BY ms DESC, list_name COLLATE "C") FILTER (WHERE ms > 0) AS by_user,
        first(list_name ORDER BY name_ms DESC, list_name COLLATE "C") FILTER (WHERE name_ms > 0) AS by_name,
        first(list_name ORDER BY n DESC, list_name COLLATE "C") FILTER (WHERE n > 0) AS usual
    FROM others GROUP BY ALL
),
judged AS (
    SELECT c.n, c.list_name, g.usual, unnest([{'reason': 'hidden', 'guess': by_user}, {'reason': 'no_document', 'guess': coalesce(by_name, by_user)}]) AS g
    FROM cases c LEFT JOIN guesses g ON g.user_id = c.user_id AND g.task_id = c.task_id AND g.task_name IS NOT DISTINCT FROM c.task_name
)
SELECT g.reason, sum(n)::BIGINT AS n_entries, coalesce(sum(n) FILTER (WHERE g.guess = list_name), 0)::BIGINT AS n_correct,
    coalesce(sum(n) FILTER (WHERE g.guess = list_name), 0)::DOUBLE / sum(n) AS accuracy,
    coalesce(sum(n) FILTER (WHERE usual = list_name), 0)::BIGINT AS n_usual
FROM judged GROUP BY ALL
"""

ALL = {
    "current_time_entries": CURRENT_TIME_ENTRIES,
    "filter_period": FILTER_PERIOD,
    "filter_assignees": FILTER_ASSIGNEES,
    "drop_blocked": DROP_BLOCKED,
    "count_entries": COUNT_ENTRIES,
    "count_tasks": COUNT_TASKS,
    "flatten_entries": FLATTEN_ENTRIES,
    "with_hours": WITH_HOURS,
    "referenced_tasks": REFERENCED_TASKS,
    "lookup_tasks": LOOKUP_TASKS,
    "flatten_tasks": FLATTEN_TASKS,
    "enrich_entries": ENRICH_ENTRIES,
    "user_totals": USER_TOTALS,
    "project_hours": PROJECT_HOURS,
    "project_share": PROJECT_SHARE,
    "task_hours": TASK_HOURS,
    "task_report_rows": TASK_REPORT_ROWS,
    "order_report": ORDER_REPORT,
    "first_team": FIRST_TEAM,
    "team_members": TEAM_MEMBERS,
    "number_members": NUMBER_MEMBERS,
    "select_member": SELECT_MEMBER,
    "assignee_list": ASSIGNEE_LIST,
    "username_collisions": USERNAME_COLLISIONS,
    "repeated_entry_ids": REPEATED_ENTRY_IDS,
    "running_timers": RUNNING_TIMERS,
    "load_task_docs": LOAD_TASK_DOCS,
    "publish_enriched_entries": PUBLISH_ENRICHED_ENTRIES,
    "weekly_project_hours": WEEKLY_PROJECT_HOURS,
    "team_project_totals": TEAM_PROJECT_TOTALS,
    "unmatched_entry_hours": UNMATCHED_ENTRY_HOURS,
    "quarantine_bad_entries": QUARANTINE_BAD_ENTRIES,
    "localize_times": LOCALIZE_TIMES,
    "pad_entries": PAD_ENTRIES,
    "timesheet_by_instant": TIMESHEET_BY_INSTANT,
    "daily_timesheet": DAILY_TIMESHEET,
    "order_timesheet": ORDER_TIMESHEET,
    "blank_cells": BLANK_CELLS,
    "summary_lines": SUMMARY_LINES,
    "report_file_names": REPORT_FILE_NAMES,
    "write_entries_snapshot": WRITE_ENTRIES_SNAPSHOT,
    "write_tasks_snapshot": WRITE_TASKS_SNAPSHOT,
    "export_task_reports": EXPORT_TASK_REPORTS,
    "period_bounds": PERIOD_BOUNDS,
    "period_labels": PERIOD_LABELS,
    "date_spine": DATE_SPINE,
    "user_directory": USER_DIRECTORY,
    "missing_timesheet_days": MISSING_TIMESHEET_DAYS,
    "weekly_restatements": WEEKLY_RESTATEMENTS,
    "overlapping_user_entries": OVERLAPPING_USER_ENTRIES,
    "entries_asof_task_list": ENTRIES_ASOF_TASK_LIST,
    "task_redirects": TASK_REDIRECTS,
    "entry_quality_summary": ENTRY_QUALITY_SUMMARY,
    "ingest_entry_responses": INGEST_ENTRY_RESPONSES,
    "stream_ingest_entry_responses": INGEST_ENTRY_RESPONSES,
    "upsert_time_entries": UPSERT_TIME_ENTRIES,
    "stream_upsert_entries": UPSERT_TIME_ENTRIES,
    "project_share_all_teams": PROJECT_SHARE_ALL_TEAMS,
    "report_requests_batch": REPORT_REQUESTS_BATCH,
    "stream_daily_user_hours": STREAM_DAILY_USER_HOURS,
    "export_daily_timesheets": EXPORT_DAILY_TIMESHEETS,
    "timesheet_report_job": TIMESHEET_REPORT_JOB,
    "report_request_status": REPORT_REQUEST_STATUS,
    "billable_project_hours": BILLABLE_PROJECT_HOURS,
    "export_instant_timesheets_cells": EXPORT_INSTANT_TIMESHEETS_CELLS,
    "suggest_entry_project_accuracy": SUGGEST_ENTRY_PROJECT_ACCURACY,
    "compact_landed_responses": COMPACT_LANDED_RESPONSES,
    "refresh_dashboard_hours": REFRESH_DASHBOARD_HOURS,
    "replay_saved_report": REPLAY_SAVED_REPORT,
    "plan_refetches": PLAN_REFETCHES,
    "task_project_history": TASK_PROJECT_HISTORY,
}
