"""Reference SQL (DuckDB dialect) stating what the origination, outreach and retention
queries return, over tables registered as views under their own names. The tests compare
these with the Spark jobs row for row."""

# Current value per key of the application store: newest stamp, then greatest value.
CURRENT = """
cur AS (
  SELECT object_id, coll_id, coll_type, meta_key, meta_value, stamp, updated_by FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id, coll_id, coll_type, meta_key
                                 ORDER BY stamp DESC, meta_value DESC NULLS LAST, updated_by DESC NULLS LAST) AS rn
    FROM lapp_meta) WHERE rn = 1
),
lcur AS (SELECT * FROM cur WHERE coll_id = 'lapp'),
apps AS (SELECT DISTINCT object_id FROM lcur WHERE meta_key = 'lapp_id')
"""

LEAD_CURRENT = """
leadcur AS (
  SELECT object_id, meta_key, meta_value FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id, coll_id, coll_type, meta_key
                                 ORDER BY stamp DESC, meta_value DESC NULLS LAST, updated_by DESC NULLS LAST) AS rn
    FROM lead_meta WHERE coll_id = 'lead') WHERE rn = 1
)
"""

VALID_MOBILE = "regexp_full_match({c}, '(\\+91|0)?[6-9][0-9]{{9}}')"


def _v(key: str, src: str = "lcur") -> str:
    return f"max(CASE WHEN {src}.meta_key = '{key}' THEN {src}.meta_value END)"


APPLICATION_ATTRIBUTES_LATEST_SQL = "WITH " + CURRENT + " SELECT * FROM cur"

APPLICATION_PLAIN_FIELDS_SQL = "WITH " + CURRENT + f"""
, w AS (
  SELECT a.object_id, {_v('lapp_stage')} AS lapp_stage, {_v('lapp_status')} AS lapp_status,
    {_v('is_archived')} AS is_archived, {_v('channel_code')} AS channel_code, {_v('loan_city')} AS loan_city,
    {_v('mobile_number')} AS mobile_number, {_v('personal_email')} AS personal_email,
    {_v('full_name')} AS full_name, {_v('lead_id')} AS lead_id, {_v('relationship_manager')} AS rm,
    {_v('lan_id')} AS lan_id, {_v('customer_id')} AS customer_id, {_v('lapp_status_label')} AS label
  FROM apps a LEFT JOIN lcur ON lcur.object_id = a.object_id GROUP BY a.object_id)
SELECT object_id AS lapp_id, left(lapp_stage, 50) AS current_stage, coalesce(lapp_status, '') AS current_status,
  coalesce(is_archived, 'no') AS is_archived, left(channel_code, 50) AS channel_code, loan_city,
  left(mobile_number, 15) AS mobile_number, personal_email, full_name,
  CASE WHEN trim(left(lead_id, 100)) = '' THEN NULL ELSE left(lead_id, 100) END AS lead_id,
  CASE WHEN trim(rm) = '' THEN NULL ELSE rm END AS relationship_manager,
  coalesce(left(lan_id, 50), '') AS lan_id, left(customer_id, 50) AS customer_id,
  CASE WHEN lower(trim(left(lapp_stage, 50))) = 'rejected' THEN left(label, 100) END AS rejected_reason
FROM w
"""

MILESTONE_SPECS = (
    ("rejected_dt", "process_stage", "rejected"), ("orig_login_dt", "process_stage", "credit-appraisal"),
    ("decision_init_dt", "process_stage", "credit-decision"), ("ops_init_dt", "process_stage", "cpv"),
    ("approval_init_dt", "process_stage", "credit-approval"), ("form_completed_dt", "process_status", "form-completed"),
    ("decision_completion_time", "process_status", "credit-documentation-initiated"),
    ("documentation_init_time", "process_status", "waiting-for-documentation"),
    ("approval_done_dt", "process_status", "active"), ("rate_checked_dt", "process_status", "rate-checked"),
)

APPLICATION_FUNNEL_MILESTONES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM process_turnaround WHERE process_type = 'lapp_status_change')
SELECT lapp_id, """ + ", ".join(
    f"arg_min(CASE WHEN {c} = '{v}' THEN process_dt END, CASE WHEN {c} = '{v}' THEN id END) AS {n}"
    for n, c, v in MILESTONE_SPECS) + """,
  arg_min(CASE WHEN process_stage = 'incomplete-application' AND process_status = 'availed-offer' THEN process_dt END,
          CASE WHEN process_stage = 'incomplete-application' AND process_status = 'availed-offer' THEN id END)
    AS offer_availed_dt,
  arg_min(CASE WHEN process_stage = 'incomplete-application' AND process_status = 'docs-uploaded' THEN process_dt END,
          CASE WHEN process_stage = 'incomplete-application' AND process_status = 'docs-uploaded' THEN id END)
    AS doc_uploaded_dt
FROM ch GROUP BY lapp_id
"""

APPLICATION_ACTIVITY_SPAN_SQL = """
WITH u AS (SELECT DISTINCT * FROM process_turnaround)
SELECT lapp_id, min(process_dt) AS first_activity_dt, max(process_dt) AS last_activity_dt,
  (SELECT x.updated_by FROM u x WHERE x.lapp_id = u.lapp_id AND x.process_stage = 'rejected'
   ORDER BY x.id LIMIT 1) AS rejected_by
FROM u GROUP BY lapp_id
"""

APPLICATION_BUREAU_PULLS_SQL = """
WITH p AS (
  SELECT CASE WHEN lapp_id IS NULL OR trim(lapp_id) = '' THEN 'external' ELSE lapp_id END AS lapp_id,
         process_id, process_type AS process_name, process_dt, updated_by
  FROM process_meta WHERE process_type IN ('cibil', 'crif')),
g AS (SELECT lapp_id, process_name, process_id, min(process_dt) AS dt FROM p GROUP BY ALL)
SELECT g.lapp_id, g.process_id, g.process_name, 'Bureau' AS process_type, CAST(NULL AS VARCHAR) AS process_subtype,
  (SELECT min(p.updated_by) FROM p WHERE p.lapp_id = g.lapp_id AND p.process_name = g.process_name
     AND p.process_id IS NOT DISTINCT FROM g.process_id AND p.process_dt = g.dt) AS "user",
  1 AS completed, CASE g.process_name WHEN 'cibil' THEN 49 ELSE 22 END AS cost, g.process_name AS vendor,
  g.dt AS initiated_dt, g.dt AS work_started_dt, g.dt AS completion_dt
FROM g
"""

APPLICATION_CREDIT_EXPOSURE_SQL = """
WITH a AS (
  SELECT lapp_id, lower(rtrim(acct_type)) AS t,
    CASE WHEN current_bal IS NULL OR trim(current_bal) = '' THEN NULL
         ELSE coalesce(TRY_CAST(nullif(regexp_extract(trim(current_bal), '^(-?[0-9]+(\\.[0-9]+)?)', 1), '')
                                AS DECIMAL(20,2)), 0) END AS bal
  FROM credit_accounts)
SELECT lapp_id,
  CAST(coalesce(sum(CASE WHEN t IN ('housing loan', 'microfinance – housing loan', 'microfinance housing loan')
                    THEN bal END), 0) AS DECIMAL(30,2)) AS hl_current_outstanding,
  CAST(coalesce(sum(CASE WHEN t IN ('credit card', 'non-funded credit facility', 'kisan credit card',
                    'secured credit card', 'corporate credit card', 'loan on credit card') THEN bal END), 0)
       AS DECIMAL(30,2)) AS cc_current_outstanding,
  CAST(coalesce(sum(CASE WHEN t IS NOT NULL AND t NOT IN ('housing loan', 'microfinance – housing loan',
                    'microfinance housing loan', 'credit card', 'non-funded credit facility', 'kisan credit card',
                    'secured credit card', 'corporate credit card', 'loan on credit card') THEN bal END), 0)
       AS DECIMAL(30,2)) AS non_hl_current_outstanding
FROM a GROUP BY lapp_id
"""

CONTACT_VALIDATION_SQL = "WITH " + CURRENT + ", " + LEAD_CURRENT + """
, m AS (
  SELECT object_id, 'lapp' AS object_type, max(meta_value) AS mobile_number FROM lcur
  WHERE meta_key = 'mobile_number' GROUP BY object_id
  UNION ALL
  SELECT object_id, 'lead', max(meta_value) FROM leadcur WHERE meta_key = 'mobile_number' GROUP BY object_id)
SELECT object_id, object_type, mobile_number,
  CASE WHEN coalesce(""" + VALID_MOBILE.format(c="mobile_number") + """, false) THEN 'valid' ELSE 'invalid' END
    AS validity
FROM m
"""

APPLICATION_OUTREACH_COUNTERS_SQL = """
WITH q AS (SELECT DISTINCT * FROM callcenter_queue WHERE object_type = 'lapp')
SELECT object_id AS lapp_id, CAST(coalesce(sum(email_count), 0) AS BIGINT) AS outbound_email_count,
  CAST(coalesce(sum(sms_count), 0) AS BIGINT) AS outbound_sms_count,
  CAST(coalesce(sum(calling_count), 0) AS BIGINT) AS outbound_calling_count,
  min(calling_start_date) AS outbound_calling_start_dt, max(calling_end_date) AS outbound_calling_end_dt
FROM q GROUP BY object_id
"""

APPLICATION_STAGE_TURNAROUND_SQL = """
WITH u AS (SELECT DISTINCT * FROM process_turnaround),
ch AS (SELECT * FROM u WHERE process_type = 'lapp_status_change'),
st AS (SELECT * FROM (VALUES ('credit-appraisal', 'Appraisal'), ('credit-decision', 'Decisioning'),
                             ('cpv', 'Ops'), ('credit-approval', 'Approval')) v(stage, name)),
g AS (
  SELECT c.lapp_id, s.stage, s.name, min(c.process_dt) AS initiated_dt, max(c.process_dt) AS last_dt,
    arg_min(struct_pack(p := c.process_id, u := c.updated_by, s := c.process_status), c.id) AS f
  FROM ch c JOIN st s ON c.process_stage = s.stage GROUP BY ALL)
SELECT g.lapp_id, g.name AS process_name, g.f.p AS process_id, g.f.u AS "user", g.stage AS process_type,
  g.f.s AS process_subtype,
  g.initiated_dt,
  coalesce((SELECT min(w.process_dt) FROM u w WHERE w.lapp_id = g.lapp_id AND w.process_type = 'lapp_stage_work_started'
            AND w.process_stage = g.stage), g.initiated_dt) AS work_started_dt,
  (SELECT min(c.process_dt) FROM ch c WHERE c.lapp_id = g.lapp_id AND c.process_dt > g.last_dt) AS completion_dt,
  CASE WHEN (SELECT min(c.process_dt) FROM ch c WHERE c.lapp_id = g.lapp_id AND c.process_dt > g.last_dt) IS NULL
       THEN 0 ELSE 1 END AS completed
FROM g
"""

APPLICATION_CHANGE_SEED_SQL = """
SELECT DISTINCT object_id, 'changed' AS activity, 'lapp' AS object_type FROM lapp_meta
WHERE coll_id = 'lapp' AND meta_key = 'lapp_id'
  AND object_id NOT IN (SELECT object_id FROM lapp_meta WHERE meta_key = 'is_archived')
"""

SHARED_MOBILE_GROUPS_SQL = "WITH " + CURRENT + f"""
, w AS (
  SELECT a.object_id, {_v('mobile_number')} AS m, {_v('lapp_stage')} AS stage
  FROM apps a LEFT JOIN lcur ON lcur.object_id = a.object_id GROUP BY a.object_id),
v AS (SELECT object_id, right(m, 10) AS mobile, stage FROM w WHERE coalesce({VALID_MOBILE.format(c='m')}, false))
SELECT mobile, count(DISTINCT object_id) AS applications, min(object_id) AS first_application_id,
  max(object_id) AS last_application_id, list_sort(list_distinct(list(stage))) AS stages
FROM v GROUP BY mobile HAVING count(DISTINCT object_id) >= 2
"""

AGENCY_QUEUE_LOAD_SQL = """
SELECT agency, stage, count(*) AS queue_rows, count(DISTINCT (object_id, object_type)) AS objects,
  count(DISTINCT mobile_number) AS mobiles, CAST(coalesce(sum(calling_count), 0) AS BIGINT) AS calls,
  max(calling_end_date) AS last_call_end
FROM callcenter_queue GROUP BY agency, stage
"""

SWEEP_ORPHAN_APPLICATIONS_SQL = "WITH " + CURRENT + """
SELECT object_id, count(*) AS attribute_rows, max(stamp) AS last_stamp FROM lapp_meta
WHERE coll_id = 'lapp'
  AND object_id NOT IN (SELECT object_id FROM lapp_meta WHERE coll_id = 'lapp' AND meta_key = 'lapp_id')
  AND object_id NOT IN (SELECT object_id FROM lcur WHERE meta_key = 'is_archived'
                        AND lower(trim(meta_value)) = 'yes')
GROUP BY object_id
"""

PURGE_JUNK_APPLICATIONS_SQL = "WITH " + CURRENT + f"""
, w AS (
  SELECT a.object_id, {_v('lapp_stage')} AS stage, {_v('is_archived')} AS arch, {_v('lapp_date')} AS d
  FROM apps a LEFT JOIN lcur ON lcur.object_id = a.object_id GROUP BY a.object_id)
SELECT object_id AS lapp_id, TRY_CAST(d AS DATE) AS lapp_date, TIMESTAMP '2024-01-01 00:00:00' AS stamp,
  stage AS lapp_stage, CAST(NULL AS VARCHAR) AS lapp_meta, 0 AS is_lapp_meta, 1 AS lapp_meta_deleted
FROM w
WHERE lower(rtrim(stage)) = 'junk' AND coalesce(lower(rtrim(arch)), '') <> 'yes'
  AND TRY_CAST(d AS DATE) <= DATE '2023-12-27'
"""

CHANNEL_CONVERSION_SQL = APPLICATION_PLAIN_FIELDS_SQL.replace("\nSELECT object_id AS lapp_id", "\n, pf AS (SELECT object_id AS lapp_id", 1) + """)
, done AS (
  SELECT lapp_id, arg_min(CASE WHEN process_status = 'active' THEN process_dt END,
                          CASE WHEN process_status = 'active' THEN id END) AS approval_done_dt
  FROM (SELECT DISTINCT * FROM process_turnaround WHERE process_type = 'lapp_status_change') GROUP BY lapp_id)
SELECT coalesce(lower(trim(channel_code)), '') AS channel, count(*) AS applications,
  count(approval_done_dt) AS approved,
  count(CASE WHEN lower(trim(current_stage)) = 'rejected' THEN 1 END) AS rejected,
  CAST(count(approval_done_dt) AS DOUBLE) / count(*) AS approval_rate
FROM pf LEFT JOIN done USING (lapp_id) GROUP BY 1
"""

# Call queue candidates (as_of 2024-01-01 00:00:00; 30-day lookback; idle over 30 minutes).
_AGENCY = "ag AS (SELECT object_id, min(agency) AS agency FROM call_center_agencies GROUP BY object_id)"
_OPEN = ("op AS (SELECT mobile_number, count(*) AS n_open FROM callcenter_queue "
         "WHERE lower(rtrim(stage)) = 'open' GROUP BY mobile_number)")

CALL_APPLICATION_CANDIDATES_SQL = "WITH " + CURRENT + f"""
, w AS (
  SELECT object_id, {_v('cc_queue')} AS cc, {_v('lapp_stage')} AS stage, {_v('lapp_status')} AS status,
    {_v('mobile_number')} AS mobile_number, {_v('turnaround_end')} AS te
  FROM lcur GROUP BY object_id),
c AS (
  SELECT object_id, mobile_number FROM w
  WHERE lower(rtrim(cc)) = 'initiated' AND lower(rtrim(stage)) IN ('incomplete-application', 'channel-app')
    AND status IS NOT NULL AND lower(rtrim(status)) <> 'no-offers'
    AND trim(mobile_number) <> '' AND coalesce({VALID_MOBILE.format(c='mobile_number')}, false)
    AND CAST(try_strptime(te, '%Y-%m-%d %H:%M:%S') AS DATE) >= DATE '2023-12-02'
    AND floor((epoch(TIMESTAMP '2024-01-01 00:00:00') - epoch(try_strptime(te, '%Y-%m-%d %H:%M:%S'))) / 60) >= 31
    AND object_id NOT IN (SELECT object_id FROM callcenter_queue WHERE lower(rtrim(object_type)) = 'lapp')),
pm AS (SELECT mobile_number, min(object_id) AS object_id, count(*) AS n FROM c GROUP BY mobile_number),
{_OPEN}, {_AGENCY}
SELECT pm.object_id, 'lapp' AS object_type, pm.mobile_number, CAST(pm.n * coalesce(op.n_open, 0) AS BIGINT) AS open_count,
  ag.agency
FROM pm LEFT JOIN op USING (mobile_number) JOIN ag USING (object_id)
"""

CALL_LEAD_CANDIDATES_SQL = "WITH " + CURRENT + ", " + LEAD_CURRENT + f"""
, w AS (
  SELECT object_id, {_v('cc_queue', 'leadcur')} AS cc, {_v('lead_stage', 'leadcur')} AS stage,
    {_v('mobile_number', 'leadcur')} AS mobile_number, {_v('turnaround_end', 'leadcur')} AS te
  FROM leadcur GROUP BY object_id),
c AS (
  SELECT object_id, mobile_number FROM w
  WHERE lower(rtrim(cc)) = 'initiated' AND lower(rtrim(stage)) = 'lead'
    AND trim(mobile_number) <> '' AND coalesce({VALID_MOBILE.format(c='mobile_number')}, false)
    AND CAST(try_strptime(te, '%Y-%m-%d %H:%M:%S') AS DATE) >= DATE '2023-12-02'
    AND object_id NOT IN (SELECT object_id FROM callcenter_queue WHERE lower(rtrim(object_type)) = 'lead')
    AND object_id NOT IN (SELECT meta_value FROM lcur WHERE meta_key = 'lead_id' AND meta_value IS NOT NULL)),
pm AS (SELECT mobile_number, min(object_id) AS object_id, count(*) AS n FROM c GROUP BY mobile_number),
{_OPEN}, {_AGENCY}
SELECT pm.object_id, 'lead' AS object_type, pm.mobile_number, CAST(pm.n * coalesce(op.n_open, 0) AS BIGINT) AS open_count,
  ag.agency
FROM pm LEFT JOIN op USING (mobile_number) JOIN ag USING (object_id)
"""

CALL_CLOSE_MOVED_AHEAD_SQL = "WITH " + CURRENT + f"""
, w AS (SELECT object_id, {_v('lapp_stage')} AS stage FROM lcur GROUP BY object_id
        HAVING count(CASE WHEN meta_key = 'cc_queue' THEN 1 END) > 0),
moved AS (SELECT object_id FROM w WHERE stage IS NOT NULL
          AND lower(rtrim(stage)) NOT IN ('incomplete-application', 'channel-app'))
SELECT DISTINCT q.object_id, q.object_type, q.mobile_number, q.agency, 'closed' AS stage, 'do-not-call' AS status,
  'Application moved ahead' AS reason, q.object_date, q.calling_count
FROM callcenter_queue q JOIN moved USING (object_id)
WHERE lower(rtrim(q.stage)) <> 'closed'
"""


def _archive_doc(table: str) -> str:
    return f"""
docs AS (
  SELECT object_id, to_json(list(struct_pack(coll_id := coll_id, coll_type := coll_type, meta_key := meta_key,
                                             meta_value := meta_value)
                                 ORDER BY meta_key, coll_id, coll_type, meta_value NULLS FIRST)) AS doc
  FROM (SELECT DISTINCT object_id, coll_id, coll_type, meta_key, meta_value FROM {table}) GROUP BY object_id)
"""


def _archive_apps(stage: str, cutoff: str, statuses: str | None) -> str:
    status_test = f"AND lower(rtrim(status)) IN {statuses}" if statuses else ""
    return "WITH " + CURRENT + f"""
, w AS (
  SELECT a.object_id, {_v('lapp_stage')} AS stage, {_v('lapp_status')} AS status, {_v('is_archived')} AS arch,
    {_v('lapp_date')} AS d
  FROM apps a LEFT JOIN lcur ON lcur.object_id = a.object_id GROUP BY a.object_id),
act AS (SELECT lapp_id AS object_id, max(process_dt) AS last_dt FROM process_turnaround GROUP BY lapp_id),
""" + _archive_doc("lapp_meta") + f"""
SELECT w.object_id AS lapp_id, TRY_CAST(w.d AS DATE) AS lapp_date, TIMESTAMP '2024-01-01 00:00:00' AS stamp,
  w.stage AS lapp_stage, docs.doc AS lapp_meta, 1 AS is_lapp_meta, 1 AS lapp_meta_deleted
FROM w JOIN act USING (object_id) LEFT JOIN docs USING (object_id)
WHERE lower(rtrim(w.stage)) = '{stage}' {status_test} AND coalesce(lower(rtrim(w.arch)), '') <> 'yes'
  AND TRY_CAST(w.d AS DATE) <= DATE '{cutoff}' AND CAST(act.last_dt AS DATE) <= DATE '{cutoff}'
"""


ARCHIVE_INCOMPLETE_APPLICATIONS_SQL = _archive_apps("incomplete-application", "2023-12-17",
                                                    "('your-needs', 'no-offers')")
ARCHIVE_REJECTED_APPLICATIONS_SQL = _archive_apps("rejected", "2023-09-01", None)

RETENTION_RUN_SQL = f"""
WITH held AS (SELECT object_id FROM object_archive WHERE object_type = 'lapp'),
packed AS (
  SELECT lapp_id FROM ({ARCHIVE_INCOMPLETE_APPLICATIONS_SQL}) WHERE lapp_id NOT IN (FROM held)
  UNION ALL SELECT lapp_id FROM ({ARCHIVE_REJECTED_APPLICATIONS_SQL}) WHERE lapp_id NOT IN (FROM held)),
purged AS (SELECT lapp_id FROM ({PURGE_JUNK_APPLICATIONS_SQL}) WHERE lapp_id NOT IN (FROM held))
SELECT object_id, coll_id, coll_type, meta_key, meta_value, updated_by, stamp FROM lapp_meta
WHERE object_id NOT IN (FROM purged)
  AND (object_id NOT IN (FROM packed) OR (coll_id = 'lapp' AND meta_key = 'lapp_id'))
UNION ALL
SELECT lapp_id, 'lapp', 'application_details', 'is_archived', 'yes', NULL, TIMESTAMP '2024-01-01 00:00:00' FROM packed
"""

ARCHIVE_RESTORE_SQL = """
WITH items AS (
  SELECT object_id, object_type, stamp AS archived_at, unnest(json_extract(meta, '$[*]')) AS item
  FROM (SELECT * FROM object_archive WHERE json_valid(meta)) WHERE json_type(meta) = 'ARRAY')
SELECT object_id, object_type, archived_at, item->>'$.coll_id' AS coll_id, item->>'$.coll_type' AS coll_type,
  item->>'$.meta_key' AS meta_key, item->>'$.meta_value' AS meta_value
FROM items
"""

ARCHIVE_LEADS_SQL = "WITH " + LEAD_CURRENT + """
, w AS (
  SELECT object_id, max(CASE WHEN meta_key = 'is_archived' THEN meta_value END) AS arch,
    max(CASE WHEN meta_key = 'lead_date' THEN meta_value END) AS d
  FROM leadcur GROUP BY object_id HAVING count(CASE WHEN meta_key = 'lead_id' THEN 1 END) > 0),
""" + _archive_doc("lead_meta") + """
SELECT w.object_id AS lead_id, TRY_CAST(w.d AS DATE) AS lead_date, TIMESTAMP '2024-01-01 00:00:00' AS stamp,
  docs.doc AS lead_meta, 1 AS is_lead_meta, 1 AS lead_meta_deleted
FROM w LEFT JOIN docs USING (object_id)
WHERE coalesce(lower(rtrim(w.arch)), '') <> 'yes' AND TRY_CAST(w.d AS DATE) <= DATE '2020-07-01'
"""

APPLICATION_FUNNEL_DAILY_SQL = "WITH f AS (" + APPLICATION_FUNNEL_MILESTONES_SQL + """),
u AS (UNPIVOT f ON COLUMNS(* EXCLUDE (lapp_id)) INTO NAME milestone VALUE ts)
SELECT CAST(ts AS DATE) AS day, milestone, count(*) AS applications FROM u WHERE ts IS NOT NULL GROUP BY ALL
"""

LEAD_CONVERSION_SQL = "WITH " + CURRENT + ", " + LEAD_CURRENT + f"""
, leads AS (SELECT DISTINCT object_id FROM lead_meta WHERE coll_id = 'lead'),
lm AS (SELECT object_id, right(max(meta_value), 10) AS mobile FROM leadcur WHERE meta_key = 'mobile_number'
       GROUP BY object_id HAVING coalesce({VALID_MOBILE.format(c='max(meta_value)')}, false)),
am AS (SELECT object_id, {_v('lead_id')} AS lead_id, {_v('mobile_number')} AS m FROM lcur GROUP BY object_id),
matches AS (
  SELECT l.object_id AS lead_id, a.object_id AS app_id, a.lead_id = l.object_id AS by_ref,
    coalesce(lm.mobile IS NOT NULL AND {VALID_MOBILE.format(c='a.m')} AND right(a.m, 10) = lm.mobile, false) AS by_mob
  FROM leads l LEFT JOIN lm USING (object_id) JOIN am a
    ON a.lead_id = l.object_id OR (lm.mobile IS NOT NULL AND right(a.m, 10) = lm.mobile
                                   AND coalesce({VALID_MOBILE.format(c='a.m')}, false)))
SELECT l.object_id AS lead_id, CAST(coalesce(max(CASE WHEN by_ref THEN 1 ELSE 0 END), 0) AS INTEGER) AS by_reference,
  CAST(coalesce(max(CASE WHEN by_mob THEN 1 ELSE 0 END), 0) AS INTEGER) AS by_mobile,
  count(DISTINCT app_id) AS applications, min(app_id) AS first_application_id
FROM leads l LEFT JOIN matches m ON m.lead_id = l.object_id GROUP BY l.object_id
"""

CALL_SUPPRESS_IN_PROGRESS_SQL = "WITH a AS (" + CALL_APPLICATION_CANDIDATES_SQL + "), b AS (" + \
    CALL_LEAD_CANDIDATES_SQL + "), " + CURRENT + f"""
, busy AS (SELECT {_v('mobile_number')} AS m FROM lcur GROUP BY object_id
           HAVING lower(rtrim({_v('lapp_stage')})) IN ('credit-appraisal', 'cpv', 'credit-decision', 'credit-approval'))
SELECT * FROM (SELECT * FROM a UNION ALL SELECT * FROM b)
WHERE mobile_number NOT IN (SELECT m FROM busy WHERE m IS NOT NULL)
"""

APPLICATION_OPS_PROCESS_SQL = "WITH p AS (" + APPLICATION_PLAIN_FIELDS_SQL + """),
loans AS (
  SELECT object_id, max(CASE WHEN meta_key = 'lan_id' THEN meta_value END) AS lan_id,
    max(CASE WHEN meta_key = 'ops_process' THEN meta_value END) AS ops,
    max(CASE WHEN meta_key = 'ops_process_id' THEN meta_value END) AS pid
  FROM sublan WHERE coll_id = 'sublan' AND coll_type = 'core' GROUP BY object_id)
SELECT p.lapp_id, p.lan_id,
  coalesce((SELECT max(l.pid) FROM loans l WHERE l.lan_id = p.lan_id AND lower(trim(l.ops)) = 'active'), '')
    AS process_id
FROM p WHERE trim(p.lan_id) <> ''
"""

APPLICATION_VERIFICATION_CHECKS_SQL = """
WITH r AS (SELECT * FROM sublan_collection WHERE coll_type IN ('bv', 'cpv_office', 'cpv_resi')),
g AS (
  SELECT object_id, max(reference_id) AS lapp_id, """ + ", ".join(
    f"max(CASE WHEN meta_key = '{c}_{k}' AND trim(meta_value) <> '' THEN meta_value END) AS {c}_{k}"
    for c in ("bv", "cpv_office", "cpv_resi") for k in ("created_date", "closed_date", "vendor")) + """
  FROM r GROUP BY object_id)
SELECT object_id AS process_id, lapp_id, """ + ", ".join(
    f"try_strptime({c}_created_date, '%Y-%m-%d %H:%M:%S') AS {c}_init_dt, "
    f"try_strptime({c}_closed_date, '%Y-%m-%d %H:%M:%S') AS {c}_done_dt, left({c}_vendor, 100) AS {c}_vendor"
    for c in ("bv", "cpv_office", "cpv_resi")) + """
FROM g
"""

_NUM = "'^(-?[0-9]+(\\.[0-9]+)?)'"
_INT = "'^(-?[0-9]+)'"


def _prefix(x: str, pattern: str = _NUM) -> str:
    return (f"CASE WHEN {x} IS NULL OR trim({x}) = '' THEN NULL "
            f"ELSE coalesce(nullif(regexp_extract({x}, {pattern}, 1), ''), '0') END")


def _int_below(x: str, limit: int) -> str:
    p = f"TRY_CAST({_prefix(x, _INT)} AS DECIMAL(38,0))"
    return f"CASE WHEN {p} IS NULL THEN NULL WHEN {p} < {limit} THEN CAST({p} AS INTEGER) ELSE 0 END"


APPLICATION_CLEAN_ATTRIBUTES_SQL = "WITH " + CURRENT + f"""
, w AS (
  SELECT a.object_id, {_v('req_amount')} AS req_amount, {_v('req_tenure')} AS req_tenure, {_v('dob')} AS dob,
    {_v('fixed_income')} AS fixed_income, {_v('cibil_score')} AS cibil, {_v('crif_score')} AS crif,
    {_v('home_zipcode')} AS hz, {_v('office_zipcode')} AS oz, {_v('read_bank_statement')} AS rbs,
    {_v('auto_approval')} AS aa, {_v('auto_rejection_rule')} AS ar
  FROM apps a LEFT JOIN lcur ON lcur.object_id = a.object_id GROUP BY a.object_id),
d AS (SELECT *, CAST(try_strptime(trim(dob), '%Y-%m-%d') AS DATE) AS dd FROM w),
y AS (SELECT *, 2024 - year(dd) - CASE WHEN month(dd) > 1 OR day(dd) > 1 THEN 1 ELSE 0 END AS yrs FROM d)
SELECT object_id AS lapp_id,
  TRY_CAST(TRY_CAST({_prefix('req_amount')} AS DECIMAL(38,10)) AS DECIMAL(11,0)) AS req_amount,
  {_int_below('req_tenure', 240)} AS requested_tenure,
  CASE WHEN dd IS NULL THEN NULL WHEN yrs BETWEEN 21 AND 99 THEN CAST(yrs AS INTEGER) ELSE 0 END AS age,
  CASE WHEN fixed_income IS NULL OR trim(fixed_income) = '' THEN NULL
       ELSE TRY_CAST(TRY_CAST({_prefix('left(fixed_income, 6)')} AS DECIMAL(38,10)) AS DECIMAL(8,0)) END AS fixed_income,
  CASE WHEN cibil IS NULL OR trim(cibil) = '' THEN NULL ELSE {_int_below('left(cibil, 3)', 999)} END AS cibil_score,
  {_int_below('crif', 999)} AS crif_score,
  CASE WHEN hz IS NULL OR trim(hz) = '' THEN NULL WHEN length(hz) <= 6 THEN {_int_below('hz', 10 ** 9)} ELSE 0 END
    AS home_zipcode,
  CASE WHEN oz IS NULL OR trim(oz) = '' THEN NULL WHEN length(oz) <= 6 THEN {_int_below('oz', 10 ** 9)} ELSE 0 END
    AS office_zipcode,
  CASE WHEN lower(trim(rbs)) = 'full' THEN 1 ELSE 0 END AS bank_statement_read,
  CASE WHEN lower(trim(aa)) = 'yes' THEN 1 ELSE 0 END AS auto_approval,
  CASE WHEN ar IS NULL OR trim(ar) = '' THEN 0 ELSE 1 END AS auto_reject
FROM y
"""

APPLICATION_DIRTY_KEYS_SQL = "WITH " + CURRENT + """
SELECT DISTINCT object_id FROM lapp_meta WHERE coll_id = 'lapp'
  AND object_id NOT IN (SELECT object_id FROM cur WHERE meta_key = 'is_archived' AND lower(trim(meta_value)) = 'yes')
"""

APPLICATION_REFRESH_STREAM_SQL = "WITH p AS (" + APPLICATION_PLAIN_FIELDS_SQL + """)
SELECT * FROM p WHERE lower(trim(is_archived)) <> 'yes'
"""

PROCESS_DATASET_SQL = "WITH b AS (" + APPLICATION_BUREAU_PULLS_SQL + "), s AS (" + APPLICATION_STAGE_TURNAROUND_SQL + """),
u AS (
  SELECT lapp_id AS object_id, lapp_id, process_id, "user", process_name, process_type, process_subtype, completed,
    cost, vendor, initiated_dt, work_started_dt, completion_dt, 0 AS prio FROM b
  UNION ALL
  SELECT lapp_id, lapp_id, process_id, "user", process_name, process_type, process_subtype, completed,
    CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), initiated_dt, work_started_dt, completion_dt, 1 FROM s)
SELECT * EXCLUDE (prio, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id, process_name, process_id ORDER BY prio) AS rn FROM u)
WHERE rn = 1
"""

CALL_ENQUEUE_SQL = "WITH c AS (" + CALL_SUPPRESS_IN_PROGRESS_SQL + "), " + CURRENT + ", " + LEAD_CURRENT + f"""
, la AS (
  SELECT object_id, 'lapp' AS object_type,
    max(CASE WHEN meta_key = 'personal_email' THEN coalesce(meta_value, '') END) AS personal_email,
    max(CASE WHEN meta_key = 'loan_city' THEN coalesce(meta_value, '') END) AS loan_city,
    max(CASE WHEN meta_key = 'lapp_date' THEN coalesce(meta_value, '') END) AS d,
    max(CASE WHEN meta_key = 'channel_code' THEN coalesce(meta_value, '') END) AS channel_code,
    max(CASE WHEN meta_key = 'req_scheme_id' THEN coalesce(meta_value, '') END) AS product
  FROM lcur GROUP BY object_id
  UNION ALL
  SELECT object_id, 'lead',
    max(CASE WHEN meta_key = 'personal_email' THEN coalesce(meta_value, '') END),
    max(CASE WHEN meta_key = 'loan_city' THEN coalesce(meta_value, '') END),
    max(CASE WHEN meta_key = 'lead_date' THEN coalesce(meta_value, '') END), NULL, NULL
  FROM leadcur GROUP BY object_id)
SELECT c.object_id, c.object_type, c.mobile_number, c.agency, 'open' AS stage, CAST(NULL AS VARCHAR) AS status,
  CAST(NULL AS VARCHAR) AS reason, la.personal_email, la.channel_code, la.product, la.loan_city,
  TRY_CAST(la.d AS DATE) AS object_date, 0 AS email_count, 0 AS sms_count, 0 AS calling_count,
  CAST(NULL AS TIMESTAMP) AS calling_start_date, CAST(NULL AS TIMESTAMP) AS calling_end_date
FROM c LEFT JOIN la USING (object_id, object_type)
WHERE c.open_count = 0
"""

CALL_DUPLICATE_RESOLUTION_SQL = "WITH c AS (" + CALL_SUPPRESS_IN_PROGRESS_SQL + """),
d AS (SELECT * FROM c WHERE open_count > 1)
SELECT object_id, object_type, mobile_number, agency, 'closed' AS stage, 'Discarded' AS status,
  'Duplicate Entry' AS reason, 'insert' AS action
FROM d WHERE object_type = 'lead'
UNION ALL
SELECT q.object_id, q.object_type, min(q.mobile_number), min(q.agency), 'closed', 'Discarded', 'New Application', 'update'
FROM callcenter_queue q WHERE q.mobile_number IN (SELECT mobile_number FROM d WHERE object_type = 'lapp')
GROUP BY q.object_id, q.object_type
"""
