"""Reference SQL (DuckDB dialect) stating what the loan ledger queries return.

Each constant is a direct, unoptimised statement of one query over tables registered as views
under their own names. The tests run them with DuckDB and compare row for row with the Spark
jobs. They share the clean-leg and month-spine prefix below.
"""

# Clean legs of real loans, normalised text, loan bounds and the month spine (as_of 2023-12-31).
LEDGER_SPINE = """
WITH legs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM loan_entries
    WHERE id IS NOT NULL AND sublan_id IS NOT NULL AND entry_date IS NOT NULL
      AND (debit IS NOT NULL OR credit IS NOT NULL)) WHERE rn = 1
),
n AS (
  SELECT *, lower(trim(head)) AS h, lower(trim(account)) AS a, lower(trim(entry_set)) AS e,
         lower(trim(txn_set)) AS t, lower(trim(subgroup)) AS sg
  FROM legs WHERE lower(trim(sublan_id)) <> 'lan'
),
bounds AS (
  SELECT sublan_id, min(entry_date) AS first_date,
         coalesce(max(CASE WHEN a = 'closed' THEN entry_date END), DATE '2023-12-31') AS horizon
  FROM n GROUP BY sublan_id
),
spine AS (
  SELECT sublan_id, strftime(m, '%Y%m') AS obs_month, CAST(m AS DATE) AS obs_start,
         least(CAST(last_day(m) AS DATE), horizon) AS obs_end
  FROM (SELECT sublan_id, horizon,
               unnest(generate_series(CAST(date_trunc('month', first_date) AS TIMESTAMP),
                                      CAST(greatest(date_trunc('month', first_date),
                                                    date_trunc('month', horizon)) AS TIMESTAMP),
                                      INTERVAL 1 MONTH)) AS m
        FROM bounds)
),
sl AS (
  SELECT s.sublan_id, s.obs_month, s.obs_start, s.obs_end, n.*  EXCLUDE (sublan_id),
         (n.entry_date >= s.obs_start) AS in_month
  FROM spine s LEFT JOIN n ON n.sublan_id = s.sublan_id AND n.entry_date <= s.obs_end
)
"""

INST_SETS = "('monthly instalment','instalment','advance emi','advance instalments','advance credit')"

LOAN_MONTH_CALENDAR_SQL = LEDGER_SPINE + "SELECT sublan_id, obs_month, obs_start, obs_end FROM spine"

LOAN_DAY_SPINE_SQL = LEDGER_SPINE + """
SELECT sublan_id, CAST(d AS DATE) AS obs_date, strftime(d, '%Y%m') AS obs_month,
       CAST(row_number() OVER (PARTITION BY sublan_id ORDER BY d) AS INTEGER) AS day_num
FROM (SELECT sublan_id, unnest(generate_series(CAST(first_date AS TIMESTAMP),
                                               CAST(greatest(first_date, horizon) AS TIMESTAMP),
                                               INTERVAL 1 DAY)) AS d FROM bounds)
"""


def _sum(cond: str, amount: str, scope: str = "in_month", typ: str = "DECIMAL(22,2)") -> str:
    scope_cond = "in_month AND " if scope == "in_month" else ""
    return f"CAST(coalesce(sum(CASE WHEN {scope_cond}{cond} THEN {amount} END), 0) AS {typ})"


LOAN_MONTH_BALANCES_SQL = LEDGER_SPINE + f"""
SELECT sublan_id, obs_month, obs_end,
  {_sum(f"a = 'loan account monthly instalment' AND e IN {INST_SETS}", "debit - credit")} AS instalment,
  {_sum("h = 'bank'", "debit")} AS bank_receipts,
  {_sum("a = 'loan account principal'", "debit - credit", "to_date")} AS closing_principal
FROM sl GROUP BY sublan_id, obs_month, obs_end
"""

LOAN_PERIOD_FLOWS_SQL = LEDGER_SPINE + f"""
SELECT sublan_id, obs_month,
  {_sum("a = 'loan disbursed'", "credit - debit")} AS loan_line_utilized,
  {_sum("h = 'bank'", "debit")} AS bank_receipts,
  {_sum("a = 'loan account processing fees' AND e IN ('processing fees','gst processing fees')",
        "debit - credit")} AS processing_fees,
  {_sum("h = 'interest income' AND a = 'dealer interest'", "credit - debit")} AS interest_income_dealer,
  {_sum("h = 'interest income' AND a = 'broken period interest'", "credit - debit")} AS interest_income_bpi,
  {_sum("h = 'interest income' AND a = 'days interest'", "credit - debit")} AS interest_income_days,
  {_sum("h = 'interest income' AND a IN ('monthly interest(emi)','monthly interest(interest only)',"
        "'monthly interest(flat)','monthly interest(adb)')", "credit - debit")}
    AS interest_income_monthly_interest,
  {_sum("h = 'fee income' AND a = 'processing fees'", "credit - debit")} AS fees_income_pf,
  {_sum("h = 'fee income' AND a = 'foreclosure fees'", "credit - debit")} AS fees_income_foreclosure
FROM sl GROUP BY sublan_id, obs_month
"""

LOAN_CUMULATIVE_BALANCES_SQL = LEDGER_SPINE + f"""
, c AS (
SELECT sublan_id, obs_month,
  {_sum("a = 'loan sanction'", "debit - credit", "to_date")} AS loan_amount,
  {_sum("a = 'loan disbursed'", "credit - debit", "to_date")} AS cum_loan_line_utilized,
  {_sum("a = 'loan account pending disbursement' AND h = 'loan account'", "credit - debit", "to_date")}
    AS pending_disbursal,
  {_sum("a = 'loan line'", "credit - debit", "to_date")} AS loan_line_available,
  {_sum("h = 'bank'", "debit", "to_date")} AS cum_bank_receipts,
  {_sum("a = 'loan account excess' AND h = 'loan account'", "credit - debit", "to_date")} AS cum_excess_amount,
  {_sum("a = 'loan account late payment fees' AND e IN ('late payment fees','gst late payment fees')",
        "debit - credit", "to_date")} AS cum_late_payment_fees,
  {_sum("a = 'penalty interest'", "credit - debit", "to_date")} AS cum_penalty_interest
FROM sl GROUP BY sublan_id, obs_month)
SELECT *, CAST(cum_late_payment_fees + cum_penalty_interest AS DECIMAL(22,2)) AS cum_penalty_dues,
  CAST(coalesce(cum_late_payment_fees + cum_penalty_interest
    - lag(cum_late_payment_fees + cum_penalty_interest) OVER (PARTITION BY sublan_id ORDER BY obs_month), 0)
    AS DECIMAL(22,2)) AS penalty_dues
FROM c
"""

LOAN_MILESTONES_SQL = LEDGER_SPINE + """
SELECT sublan_id, obs_month,
  min(CASE WHEN a = 'loan sanction' THEN entry_date END) AS sanction_date,
  min(CASE WHEN a = 'loan disbursed' THEN entry_date END) AS first_loan_line_utilization_date,
  max(CASE WHEN h = 'bank' AND debit > 0 THEN entry_date END) AS last_bank_receipt_date,
  min(CASE WHEN t = 'monthly instalment' THEN entry_date END) AS instalment_start_date,
  strftime(min(CASE WHEN t = 'monthly instalment' THEN entry_date END), '%Y%m') AS first_instalment_month,
  strftime(min(CASE WHEN a IN ('loan account returns','loan account late payment fees') THEN entry_date END),
           '%Y%m') AS first_bounce_month,
  arg_min(CASE WHEN a = 'closed' THEN entry_date END, CASE WHEN a = 'closed' THEN id END) AS loan_closed_date
FROM sl GROUP BY sublan_id, obs_month
"""

LOAN_INSTALMENT_SPLIT_SQL = LEDGER_SPINE + f"""
, m AS (
SELECT sublan_id, obs_month,
  {_sum(f"a = 'loan account monthly instalment' AND e IN {INST_SETS}", "debit - credit")} AS instalment,
  {_sum(f"h = 'interest income' AND e IN {INST_SETS}", "credit - debit")} AS i_raw,
  {_sum(f"a = 'loan account principal' AND e IN {INST_SETS}", "credit - debit")} AS p_raw
FROM sl GROUP BY sublan_id, obs_month),
r AS (
SELECT sublan_id, obs_month, instalment,
  CASE WHEN instalment = 0 THEN CAST(0 AS DECIMAL(22,2)) ELSE i_raw END AS instalment_interest,
  CASE WHEN instalment = 0 THEN CAST(0 AS DECIMAL(22,2)) ELSE p_raw END AS instalment_principal
FROM m)
SELECT sublan_id, obs_month, instalment, instalment_interest, instalment_principal,
  CAST(sum(instalment) OVER w AS DECIMAL(32,2)) AS cum_instalment,
  CAST(sum(instalment_interest) OVER w AS DECIMAL(32,2)) AS cum_instalment_interest,
  CAST(sum(instalment_principal) OVER w AS DECIMAL(32,2)) AS cum_instalment_principal,
  CAST(coalesce(lag(instalment) OVER (PARTITION BY sublan_id ORDER BY obs_month), 0) AS DECIMAL(22,2))
    AS previous_instalment
FROM r WINDOW w AS (PARTITION BY sublan_id ORDER BY obs_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LOAN_MORATORIUM_FLAGS_SQL = LEDGER_SPINE + """
, f AS (
SELECT s.sublan_id, s.obs_month,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM n WHERE n.sublan_id = s.sublan_id AND n.h = 'interest income'
                           AND n.sg = 'moratorium' AND n.entry_date BETWEEN s.obs_start AND s.obs_end)
         OR EXISTS (SELECT 1 FROM n WHERE n.sublan_id = s.sublan_id AND n.t = 'eom moratorium'
                      AND n.sg = 'eom_moratorium' AND strftime(n.due_date, '%Y%m') = s.obs_month)
       THEN 1 ELSE 0 END AS INTEGER) AS moratorium_month
FROM spine s)
SELECT sublan_id, obs_month, moratorium_month,
  CAST(max(moratorium_month) OVER (PARTITION BY sublan_id) AS INTEGER) AS moratorium FROM f
"""

LOAN_TERMS_AS_OF_SQL = LEDGER_SPINE + """
, last_doc AS (
SELECT sublan_id, obs_month,
  arg_max_null(CASE WHEN a = 'current meta' THEN current_meta END, CASE WHEN a = 'current meta' THEN id END) AS doc,
  max(CASE WHEN a = 'current meta' THEN id END) AS doc_id
FROM sl GROUP BY sublan_id, obs_month),
j AS (SELECT sublan_id, obs_month, CASE WHEN json_valid(doc) THEN CAST(doc AS JSON) END AS d FROM last_doc)
SELECT sublan_id, obs_month,
  TRY_CAST(trim(d->>'tenure') AS INTEGER) AS loan_tenure,
  TRY_CAST(trim(d->>'interest_rate') AS DECIMAL(10,2)) AS interest_rate,
  TRY_CAST(trim(d->>'next_instalment_date') AS DATE) AS next_instalment_date,
  TRY_CAST(trim(d->>'next_instalment_due_date') AS DATE) AS next_instalment_due_date,
  TRY_CAST(trim(d->>'next_instalment_amount') AS DECIMAL(12,2)) AS next_instalment_amount,
  TRY_CAST(trim(d->>'instalments_left') AS INTEGER) AS instalments_left,
  TRY_CAST(trim(d->>'instalments_total') AS INTEGER) AS instalments_total,
  TRY_CAST(trim(d->>'end_date') AS DATE) AS instalment_end_date
FROM j
"""

LOAN_STATUS_HISTORY_SQL = LEDGER_SPINE + """
, st AS (
SELECT sublan_id, obs_month,
  trim(arg_max(CASE WHEN h = 'loan status' THEN account END, CASE WHEN h = 'loan status' THEN id END)) AS loan_status
FROM sl GROUP BY sublan_id, obs_month),
fin AS (SELECT sublan_id, trim(arg_max(account, id)) AS final_loan_status FROM n WHERE h = 'loan status' GROUP BY sublan_id)
SELECT st.sublan_id, st.obs_month, st.loan_status, fin.final_loan_status
FROM st LEFT JOIN fin USING (sublan_id)
"""

LOAN_BOUNCE_METRICS_SQL = LEDGER_SPINE + """
, b AS (
SELECT sublan_id, obs_month,
  count(DISTINCT CASE WHEN in_month AND e IN ('bounce','late payment fees','gst late payment fees')
                       AND a IN ('loan account returns','loan account late payment fees') THEN id END) AS nb
FROM sl GROUP BY sublan_id, obs_month)
SELECT sublan_id, obs_month, CAST(CASE WHEN nb > 0 THEN 1 ELSE 0 END AS INTEGER) AS bounce_month,
  CAST(nb AS BIGINT) AS no_of_bounces,
  CAST(sum(nb) OVER (PARTITION BY sublan_id ORDER BY obs_month
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_no_of_bounces
FROM b
"""

LOAN_LAST_DEBIT_OUTCOME_SQL = LEDGER_SPINE + """
, last_txn AS (
SELECT sublan_id, obs_month, obs_start, obs_end,
  max(CASE WHEN in_month AND t = 'nach update' THEN txn_set_id END) AS txn
FROM sl GROUP BY ALL),
outcome AS (
SELECT l.sublan_id, l.obs_month,
  max(CASE WHEN (n.h IN ('bank','nach','not presented') OR n.a IN ('loan account excess','loan account returns'))
           AND n.e = 'bounce' THEN 1 END) AS b,
  max(CASE WHEN (n.h IN ('bank','nach','not presented') OR n.a IN ('loan account excess','loan account returns'))
           AND n.e IN ('nach not presented','drawdown nach not presented') THEN 1 END) AS np,
  max(CASE WHEN n.h IN ('bank','nach','not presented') OR n.a IN ('loan account excess','loan account returns')
           THEN 1 END) AS o,
  max(CASE WHEN n.entry_date BETWEEN l.obs_start AND l.obs_end THEN n.entry_date END) AS last_nach_date
FROM last_txn l JOIN n ON n.sublan_id = l.sublan_id AND n.txn_set_id = l.txn
GROUP BY l.sublan_id, l.obs_month)
SELECT s.sublan_id, s.obs_month,
  CASE WHEN b = 1 THEN 'Bounce' WHEN np = 1 THEN 'Not Presented' WHEN o = 1 THEN 'success' END AS last_nach_status,
  o.last_nach_date
FROM spine s LEFT JOIN outcome o USING (sublan_id, obs_month)
"""

# Daily state by direct day-by-day recursion per loan (the literal bookkeeping rules).
DAILY_STATE = LEDGER_SPINE + f"""
, days AS (
  SELECT sublan_id, CAST(d AS DATE) AS obs_date,
         CAST(row_number() OVER (PARTITION BY sublan_id ORDER BY d) AS INTEGER) AS day_num
  FROM (SELECT sublan_id, unnest(generate_series(CAST(first_date AS TIMESTAMP),
                                                 CAST(greatest(first_date, horizon) AS TIMESTAMP),
                                                 INTERVAL 1 DAY)) AS d FROM bounds)
),
mor AS (
  SELECT s.sublan_id, s.obs_month,
    CASE WHEN EXISTS (SELECT 1 FROM n WHERE n.sublan_id = s.sublan_id AND n.h = 'interest income'
                        AND n.sg = 'moratorium' AND n.entry_date BETWEEN s.obs_start AND s.obs_end)
           OR EXISTS (SELECT 1 FROM n WHERE n.sublan_id = s.sublan_id AND n.t = 'eom moratorium'
                        AND n.sg = 'eom_moratorium' AND strftime(n.due_date, '%Y%m') = s.obs_month)
         THEN 1 ELSE 0 END AS mm
  FROM spine s
),
raw AS (
  SELECT d.sublan_id, d.obs_date, d.day_num, coalesce(any_value(m.mm), 0) AS mm,
    coalesce(sum(CASE WHEN a = 'loan account monthly instalment' AND e IN {INST_SETS} THEN debit - credit END), 0) AS inst0,
    coalesce(sum(CASE WHEN a = 'loan account principal' AND e IN {INST_SETS} THEN credit - debit END), 0) AS p0,
    coalesce(sum(CASE WHEN h = 'interest income' AND e IN {INST_SETS} THEN credit - debit END), 0) AS i0,
    coalesce(sum(CASE
      WHEN a = 'loan account processing fees' AND e IN ('processing fees','gst processing fees') THEN debit - credit
      WHEN a = 'broken period interest' THEN credit - debit
      WHEN h = 'insurance dealer' THEN credit - debit
      WHEN a = 'loan account foreclosure fees' AND e IN ('foreclosure fees','gst foreclosure fees') THEN debit - credit
      WHEN a = 'days interest' THEN credit - debit
      WHEN a = 'loan account late payment fees' AND e IN ('late payment fees','gst late payment fees') THEN debit - credit
      WHEN a = 'penalty interest' THEN credit - debit END), 0) AS charges,
    coalesce(sum(CASE WHEN a = 'penalty waiver' AND e = 'receipt' THEN debit - credit END), 0) AS waiver,
    coalesce(sum(CASE WHEN a IN ('loan account dues','loan account instalment dues','loan account future dues',
                                 'loan account monthly instalment','loan account prepayment')
                      THEN debit - credit END), 0) AS dues,
    coalesce(sum(CASE WHEN a = 'loan account principal' THEN debit - credit END), 0) AS princ,
    max(CASE WHEN t = 'eom moratorium' THEN 1 ELSE 0 END) AS eom
  FROM days d
  LEFT JOIN n ON n.sublan_id = d.sublan_id AND n.entry_date = d.obs_date
  LEFT JOIN mor m ON m.sublan_id = d.sublan_id AND m.obs_month = strftime(d.obs_date, '%Y%m')
  GROUP BY d.sublan_id, d.obs_date, d.day_num
),
post AS (
  SELECT sublan_id, obs_date, day_num, mm, coalesce(eom, 0) AS eom,
    CAST(CASE WHEN mm = 1 AND inst0 > 0 THEN 0 ELSE inst0 END AS DECIMAL(38,2)) AS inst,
    CAST(CASE WHEN inst0 <> 0 AND NOT (mm = 1 AND inst0 > 0) THEN p0 ELSE 0 END AS DECIMAL(38,2)) AS principal,
    CAST(CASE WHEN inst0 <> 0 AND NOT (mm = 1 AND inst0 > 0) THEN i0 ELSE 0 END AS DECIMAL(38,2)) AS interest,
    CAST(CASE WHEN mm = 1 AND inst0 > 0 THEN inst0 ELSE 0 END AS DECIMAL(38,2)) AS deferred,
    CAST(charges AS DECIMAL(38,2)) AS charges, CAST(waiver AS DECIMAL(38,2)) AS waiver,
    CAST(sum(dues) OVER w AS DECIMAL(38,2)) AS d,
    CAST(sum(princ) OVER w AS DECIMAL(38,2)) AS closing_principal,
    max(CASE WHEN (CASE WHEN inst0 <> 0 AND NOT (mm = 1 AND inst0 > 0) THEN p0 ELSE 0 END) > 0
               OR (CASE WHEN inst0 <> 0 AND NOT (mm = 1 AND inst0 > 0) THEN i0 ELSE 0 END) > 0
             THEN 1 ELSE 0 END) OVER w AS comp
  FROM raw WINDOW w AS (PARTITION BY sublan_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
wf AS (
  WITH RECURSIVE r(sublan_id, day_num, p, e, i) AS (
    SELECT sublan_id, day_num, p, e,
           CAST(CASE WHEN comp = 1 AND least(inst, d - p - e) > 0 THEN least(inst, d - p - e) ELSE 0 END
                AS DECIMAL(38,2))
    FROM (SELECT *, CAST(CASE WHEN eom = 1 THEN 0 ELSE least(deferred, d - p) END AS DECIMAL(38,2)) AS e
          FROM (SELECT *, CAST(least(charges - waiver, d) AS DECIMAL(38,2)) AS p FROM post WHERE day_num = 1))
    UNION ALL
    SELECT sublan_id, day_num, p, e,
           CAST(CASE WHEN comp = 1 AND least(pi + inst, d - p - e) > 0 THEN least(pi + inst, d - p - e) ELSE 0 END
                AS DECIMAL(38,2))
    FROM (SELECT *, CAST(CASE WHEN eom = 1 THEN 0 ELSE least(pe + deferred, d - p) END AS DECIMAL(38,2)) AS e
          FROM (SELECT b.*, r.i AS pi, r.e AS pe, CAST(least(r.p + b.charges - b.waiver, b.d) AS DECIMAL(38,2)) AS p
                FROM r JOIN post b ON b.sublan_id = r.sublan_id AND b.day_num = r.day_num + 1))
  )
  SELECT post.*, r.p, r.e, r.i FROM post JOIN r USING (sublan_id, day_num)
),
comps AS (
  SELECT sublan_id, obs_date AS cday, 0 AS ord, principal AS amt, 'principal' AS typ FROM wf WHERE principal > 0
  UNION ALL
  SELECT sublan_id, obs_date, 1, interest, 'interest' FROM wf WHERE interest > 0
),
cover AS (
  SELECT w.sublan_id, w.obs_date, c.cday, c.ord, c.amt, c.typ, w.i,
         sum(c.amt) OVER (PARTITION BY w.sublan_id, w.obs_date ORDER BY c.cday DESC, c.ord DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS suffix,
         row_number() OVER (PARTITION BY w.sublan_id, w.obs_date ORDER BY c.cday DESC, c.ord DESC) AS rn_newest
  FROM wf w JOIN comps c ON c.sublan_id = w.sublan_id AND c.cday <= w.obs_date
  WHERE w.i > 0
),
aged AS (
  SELECT sublan_id, obs_date,
    sum(CASE WHEN typ = 'principal' THEN
          CASE WHEN suffix <= i THEN amt WHEN suffix - amt < i THEN i - (suffix - amt) ELSE 0 END END)
      + coalesce(max(CASE WHEN rn_newest = 1 AND typ = 'principal' THEN greatest(i - tot, 0) END), 0) AS cp,
    sum(CASE WHEN typ = 'interest' THEN
          CASE WHEN suffix <= i THEN amt WHEN suffix - amt < i THEN i - (suffix - amt) ELSE 0 END END)
      + coalesce(max(CASE WHEN rn_newest = 1 AND typ = 'interest' THEN greatest(i - tot, 0) END), 0) AS ci,
    CASE WHEN max(i) > max(tot) THEN max(CASE WHEN rn_newest = 1 THEN cday END)
         ELSE min(CASE WHEN suffix - amt < i THEN cday END) END AS dpd_start
  FROM (SELECT *, max(suffix) OVER (PARTITION BY sublan_id, obs_date) AS tot FROM cover)
  GROUP BY sublan_id, obs_date
),
daily AS (
  SELECT w.*, CAST(coalesce(a.cp, 0) AS DECIMAL(38,2)) AS cip, CAST(coalesce(a.ci, 0) AS DECIMAL(38,2)) AS cii,
    a.dpd_start,
    CAST(coalesce((SELECT count(*) FROM wf x WHERE x.sublan_id = w.sublan_id AND x.obs_date > a.dpd_start
                     AND x.obs_date <= w.obs_date AND x.mm = 0), 0) AS INTEGER) AS dpd_days
  FROM wf w LEFT JOIN aged a USING (sublan_id, obs_date)
)
"""

LOAN_DAILY_POSTINGS_SQL = DAILY_STATE + """
SELECT sublan_id, obs_date, CAST(inst AS DECIMAL(22,2)) AS inst, CAST(principal AS DECIMAL(22,2)) AS principal,
  CAST(interest AS DECIMAL(22,2)) AS interest, CAST(deferred AS DECIMAL(22,2)) AS deferred,
  CAST(charges AS DECIMAL(28,2)) AS charges, CAST(waiver AS DECIMAL(22,2)) AS waiver
FROM post
"""

LOAN_DAILY_BALANCES_SQL = DAILY_STATE + """
SELECT sublan_id, obs_date, CAST(d AS DECIMAL(22,2)) AS closing_dues_account,
  CAST(closing_principal AS DECIMAL(22,2)) AS closing_principal FROM post
"""

LOAN_DUES_WATERFALL_SQL = DAILY_STATE + """
SELECT sublan_id, obs_date, CAST(d AS DECIMAL(22,2)) AS closing_dues_account, p AS closing_penalty_dues,
  e AS closing_eom_adjustment, i AS closing_instalment, CAST(d - p - e - i AS DECIMAL(38,2)) AS closing_primary_dues,
  CAST(d AS DECIMAL(22,2)) AS closing_all_dues
FROM wf
"""

LOAN_FIFO_AGEING_SQL = DAILY_STATE + """
SELECT sublan_id, obs_date, cip AS closing_instalment_principal, cii AS closing_instalment_interest,
  dpd_start, dpd_days FROM daily
"""

LOAN_MONTH_ROLLUP_SQL = DAILY_STATE + """
, dd AS (
  SELECT *, strftime(obs_date, '%Y%m') AS obs_month,
    coalesce(lag(d) OVER w, 0) AS o_all, coalesce(lag(p) OVER w, 0) AS o_pen,
    coalesce(lag(d - p - e - i) OVER w, 0) AS o_pri, coalesce(lag(i) OVER w, 0) AS o_inst,
    coalesce(lag(d) OVER w, 0) + inst + charges
      + 2 * CASE WHEN eom = 1 THEN -coalesce(lag(e) OVER w, 0) ELSE deferred END - d AS ko
  FROM daily WINDOW w AS (PARTITION BY sublan_id ORDER BY obs_date)
)
SELECT sublan_id, obs_month,
  CAST(arg_min(o_all, obs_date) AS DECIMAL(38,2)) AS opening_all_dues,
  CAST(arg_min(o_pen, obs_date) AS DECIMAL(38,2)) AS opening_penalty_dues,
  CAST(arg_min(o_pri, obs_date) AS DECIMAL(38,2)) AS opening_primary_dues,
  CAST(arg_min(o_inst, obs_date) AS DECIMAL(38,2)) AS opening_instalment,
  CAST(arg_max(d, obs_date) AS DECIMAL(38,2)) AS closing_all_dues,
  CAST(arg_max(p, obs_date) AS DECIMAL(38,2)) AS closing_penalty_dues,
  CAST(arg_max(d - p - e - i, obs_date) AS DECIMAL(38,2)) AS closing_primary_dues,
  CAST(arg_max(i, obs_date) AS DECIMAL(38,2)) AS closing_instalment,
  CAST(arg_max(cip, obs_date) AS DECIMAL(38,2)) AS closing_instalment_principal,
  CAST(arg_max(cii, obs_date) AS DECIMAL(38,2)) AS closing_instalment_interest,
  CAST(arg_max(dpd_days, obs_date) AS INTEGER) AS eom_dpd_days,
  CAST(sum(ko) AS DECIMAL(38,2)) AS knocked_off
FROM dd GROUP BY sublan_id, obs_month
"""

GRACE_STATE = DAILY_STATE + """
, m AS (
  SELECT s.sublan_id, s.obs_month, x.dpd_days AS m_dpd, x.closing_principal AS m_cp, x.i AS m_i,
    x.cip AS m_cip, x.cii AS m_cii, g.dpd_days AS g_dpd, g.closing_principal AS g_cp, g.i AS g_i,
    g.cip AS g_cip, g.cii AS g_cii, g.obs_date IS NOT NULL AS has_g
  FROM spine s
  JOIN daily x ON x.sublan_id = s.sublan_id AND x.obs_date = s.obs_end
  LEFT JOIN daily g ON g.sublan_id = s.sublan_id
    AND g.obs_date = CAST(date_trunc('month', s.obs_start) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS DATE)
)
, grace AS (SELECT sublan_id, obs_month, m_dpd AS eom_dpd_days,
  CAST(CASE WHEN has_g THEN least(m_dpd, g_dpd) ELSE m_dpd END AS INTEGER) AS dpd_days,
  CAST(m_cp AS DECIMAL(22,2)) AS eom_closing_principal,
  CAST(CASE WHEN has_g THEN least(m_cp, g_cp) ELSE m_cp END AS DECIMAL(22,2)) AS closing_principal,
  m_cip AS eom_closing_instalment_principal,
  CASE WHEN has_g AND g_i < m_i THEN g_i ELSE m_i END AS closing_instalment,
  CASE WHEN has_g AND g_i < m_i THEN g_cip ELSE m_cip END AS closing_instalment_principal,
  CASE WHEN has_g AND g_i < m_i THEN g_cii ELSE m_cii END AS closing_instalment_interest
FROM m)
"""

LOAN_GRACE_DPD_SQL = GRACE_STATE + "SELECT * FROM grace"

CUSTOMER_PORTFOLIO_SQL = GRACE_STATE + """
, last_month AS (
  SELECT sublan_id, eom_closing_principal AS principal, eom_dpd_days AS dpd FROM grace
  QUALIFY row_number() OVER (PARTITION BY sublan_id ORDER BY obs_month DESC) = 1),
account AS (
  SELECT sublan_id, max(lan_id) AS lan_id, coalesce(bool_or(lower(trim(account)) = 'closed'), false) AS closed
  FROM loan_entries GROUP BY sublan_id),
customer AS (
  SELECT object_id AS lan_id, max(meta_value) AS customer_id FROM sublan
  WHERE coll_id = 'lan' AND meta_key = 'customer_id' AND trim(meta_value) <> '' GROUP BY object_id)
SELECT customer_id, count(*) AS loans, count(*) FILTER (NOT closed) AS live_loans,
  CAST(sum(principal) AS DECIMAL(38,2)) AS principal_outstanding, max(dpd) AS worst_dpd_days
FROM last_month JOIN account USING (sublan_id) LEFT JOIN customer USING (lan_id) GROUP BY customer_id
"""


# All clean legs (account-level ones included) with normalised text.
ALL_LEGS = """
WITH legs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM loan_entries
    WHERE id IS NOT NULL AND sublan_id IS NOT NULL AND entry_date IS NOT NULL
      AND (debit IS NOT NULL OR credit IS NOT NULL)) WHERE rn = 1
),
al AS (
  SELECT *, lower(trim(head)) AS h, lower(trim(account)) AS a, lower(trim(entry_set)) AS e,
         lower(trim(txn_set)) AS t, lower(trim(sublan_id)) = 'lan' AS acct_level
  FROM legs
)
"""

PORTFOLIO_MONTHLY_SUMMARY_SQL = LEDGER_SPINE + """
SELECT obs_month, count(*) AS live_loans, CAST(sum(dis) AS DECIMAL(32,2)) AS disbursed,
  CAST(sum(rec) AS DECIMAL(32,2)) AS bank_receipts, CAST(sum(cp) AS DECIMAL(32,2)) AS closing_principal
FROM (
  SELECT sublan_id, obs_month,
    coalesce(sum(CASE WHEN in_month AND a = 'loan disbursed' THEN credit - debit END), 0) AS dis,
    coalesce(sum(CASE WHEN in_month AND h = 'bank' THEN debit END), 0) AS rec,
    coalesce(sum(CASE WHEN a = 'loan account principal' THEN debit - credit END), 0) AS cp
  FROM sl GROUP BY sublan_id, obs_month)
GROUP BY obs_month
"""

CREDIT_LINE_UTILIZATION_SQL = ALL_LEGS + """
SELECT lan_id, CAST(count(CASE WHEN acct_level THEN 1 END) AS BIGINT) AS account_legs,
  CAST(coalesce(sum(CASE WHEN acct_level AND a = 'loan line' THEN credit - debit END), 0) AS DECIMAL(22,2))
    AS line_credit,
  CAST(coalesce(sum(CASE WHEN acct_level AND a = 'loan account pending disbursement' THEN credit - debit END), 0)
       AS DECIMAL(22,2)) AS pending_disbursement,
  CAST(count(DISTINCT CASE WHEN NOT acct_level THEN sublan_id END) AS BIGINT) AS loans,
  CAST(coalesce(sum(CASE WHEN NOT acct_level AND a = 'loan disbursed' THEN credit - debit END), 0) AS DECIMAL(22,2))
    AS disbursed
FROM al GROUP BY lan_id
"""

DEALER_DISBURSAL_SUMMARY_SQL = ALL_LEGS + """
SELECT trim(account) AS dealer, CAST(count(DISTINCT (sublan_id, subgroup)) AS BIGINT) AS drawdowns,
  CAST(sum(credit) AS DECIMAL(22,2)) AS paid, min(entry_date) AS first_payout, max(entry_date) AS last_payout
FROM al WHERE e = 'beneficiary disbursal' AND h = 'dealer' GROUP BY 1
"""

NACH_BOUNCE_RATE_SQL = ALL_LEGS + """
, p AS (
  SELECT txn_set_id, strftime(min(entry_date), '%Y%m') AS obs_month, max(CASE WHEN e = 'bounce' THEN 1 ELSE 0 END) AS b
  FROM al WHERE NOT acct_level GROUP BY txn_set_id HAVING max(CASE WHEN t = 'nach update' THEN 1 ELSE 0 END) = 1)
SELECT obs_month, count(*) AS presentations, CAST(sum(b) AS BIGINT) AS bounced,
  CAST(sum(b) AS DOUBLE) / count(*) AS bounce_rate
FROM p GROUP BY obs_month
"""

LOAN_CLOSURE_DETAILS_SQL = ALL_LEGS + """
SELECT sublan_id, min(entry_date) AS closure_date, strftime(min(entry_date), '%Y%m') AS closure_month,
  CAST(coalesce(sum(CASE WHEN a = 'loan account principal' THEN credit END), 0) AS DECIMAL(22,2)) AS closure_amount,
  CASE WHEN max(CASE WHEN a = 'principal transfer' THEN 1 ELSE 0 END) = 1 THEN 'Principal Transfer'
       WHEN max(CASE WHEN a = 'transfer within limit' THEN 1 ELSE 0 END) = 1 THEN 'Transfer within'
       ELSE 'Bank' END AS closure_mode
FROM al WHERE NOT acct_level AND e = 'close' GROUP BY sublan_id
"""

LOAN_INSTALMENTS_LEFT_SQL = ALL_LEGS + """
, d AS (
  SELECT sublan_id, id, due_date, debit,
    sum(debit) OVER (PARTITION BY sublan_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM al WHERE NOT acct_level AND t = 'monthly instalment' AND e = 'instalment'
    AND a = 'loan account monthly instalment' AND debit > 0),
r AS (SELECT sublan_id, sum(credit) AS r FROM al WHERE NOT acct_level AND e = 'receipt'
      AND a = 'loan account instalment dues' AND credit > 0 GROUP BY sublan_id),
left_rows AS (
  SELECT d.sublan_id, d.id, d.due_date, d.debit, CAST(least(d.debit, d.s - coalesce(r.r, 0)) AS DECIMAL(22,2))
    AS left_amount
  FROM d LEFT JOIN r USING (sublan_id) WHERE d.s > coalesce(r.r, 0))
SELECT *, count(*) OVER (PARTITION BY sublan_id) AS instalments_left,
  CAST(sum(left_amount) OVER (PARTITION BY sublan_id) AS DECIMAL(32,2)) AS total_left
FROM left_rows
"""

LOAN_VINTAGE_RECEIPTS_SQL = ALL_LEGS + """
, loans AS (
  SELECT sublan_id, date_trunc('month', min(entry_date)) AS cohort_start, sum(debit - credit) AS sanctioned
  FROM al WHERE NOT acct_level AND a = 'loan sanction' GROUP BY sublan_id),
cohorts AS (SELECT cohort_start, count(*) AS loans, sum(sanctioned) AS sanctioned_total FROM loans GROUP BY 1),
grid AS (
  SELECT c.*, m AS months_on_book FROM cohorts c,
    range(0, CAST(datediff('month', c.cohort_start, DATE '2023-12-01') + 1 AS BIGINT)) t(m)),
rec AS (SELECT l.cohort_start, x.entry_date, x.debit FROM al x JOIN loans l USING (sublan_id) WHERE x.h = 'bank')
SELECT strftime(g.cohort_start, '%Y%m') AS cohort, CAST(g.months_on_book AS INTEGER) AS months_on_book, g.loans,
  CAST(g.sanctioned_total AS DECIMAL(32,2)) AS sanctioned_total,
  CAST(coalesce((SELECT sum(r.debit) FROM rec r WHERE r.cohort_start = g.cohort_start
                 AND r.entry_date <= last_day(g.cohort_start + to_months(CAST(g.months_on_book AS INTEGER)))), 0)
       AS DECIMAL(32,2)) AS cum_receipts,
  CASE WHEN g.sanctioned_total = 0 THEN NULL ELSE
    CAST(coalesce((SELECT sum(r.debit) FROM rec r WHERE r.cohort_start = g.cohort_start
                   AND r.entry_date <= last_day(g.cohort_start + to_months(CAST(g.months_on_book AS INTEGER)))), 0)
         AS DOUBLE) / CAST(g.sanctioned_total AS DOUBLE) END AS receipt_ratio
FROM grid g
"""

LOAN_LEDGER_STATEMENT_SQL = ALL_LEGS + """
, l AS (SELECT * FROM al WHERE NOT acct_level),
days AS (SELECT DISTINCT sublan_id, entry_date FROM l),
bal AS (
  SELECT d.sublan_id, d.entry_date,
    coalesce(sum(CASE WHEN l.a = 'loan account principal' THEN l.debit - l.credit END), 0) AS b0,
    coalesce(sum(CASE WHEN l.a = 'loan account instalment dues' THEN l.debit - l.credit END), 0) AS b1,
    coalesce(sum(CASE WHEN l.a = 'loan account dues' THEN l.debit - l.credit END), 0) AS b2,
    coalesce(sum(CASE WHEN l.a = 'loan account excess' THEN l.credit - l.debit END), 0) AS b3
  FROM days d JOIN l ON l.sublan_id = d.sublan_id AND l.entry_date <= d.entry_date GROUP BY ALL)
SELECT sublan_id, id, entry_date, account, CAST(debit AS DECIMAL(22,2)) AS debit, CAST(credit AS DECIMAL(22,2)) AS credit,
  0 AS is_summary FROM l
UNION ALL
SELECT sublan_id, CAST('9999999990' || strftime(entry_date, '%Y%m%d') AS BIGINT), entry_date, 'Loan Account Principal',
  CAST(b0 AS DECIMAL(22,2)), CAST(0 AS DECIMAL(22,2)), 1 FROM bal
UNION ALL
SELECT sublan_id, CAST('9999999991' || strftime(entry_date, '%Y%m%d') AS BIGINT), entry_date,
  'Loan Account Instalment Dues', CAST(b1 AS DECIMAL(22,2)), CAST(0 AS DECIMAL(22,2)), 1 FROM bal
UNION ALL
SELECT sublan_id, CAST('9999999992' || strftime(entry_date, '%Y%m%d') AS BIGINT), entry_date, 'Loan Account Dues',
  CAST(b2 AS DECIMAL(22,2)), CAST(0 AS DECIMAL(22,2)), 1 FROM bal
UNION ALL
SELECT sublan_id, CAST('9999999993' || strftime(entry_date, '%Y%m%d') AS BIGINT), entry_date, 'Loan Account Excess',
  CAST(0 AS DECIMAL(22,2)), CAST(b3 AS DECIMAL(22,2)), 1 FROM bal
"""

DRAWDOWN_LEGS = ALL_LEGS + """
, l AS (SELECT * FROM al WHERE NOT acct_level),
dd AS (SELECT DISTINCT sublan_id, subgroup AS drawdown_id FROM l WHERE t = 'drawdown' AND subgroup IS NOT NULL),
br AS (SELECT DISTINCT l.sublan_id, dd.drawdown_id, l.txn_set_id FROM l JOIN dd
       ON l.sublan_id = dd.sublan_id AND l.subgroup = dd.drawdown_id),
dl AS (SELECT br.drawdown_id, l.* FROM br JOIN l ON l.sublan_id = br.sublan_id AND l.txn_set_id = br.txn_set_id)
"""

LOAN_DRAWDOWNS_SQL = DRAWDOWN_LEGS + """
, g AS (
  SELECT sublan_id, drawdown_id,
    arg_min(struct_pack(d := entry_date, c := credit), id) FILTER (WHERE a = 'open drawdown') AS op,
    arg_min(entry_date, id) FILTER (WHERE a = 'open drawdown instalment') AS op_inst,
    arg_max(struct_pack(d := due_date), id) FILTER (WHERE a = 'open drawdown accrual') AS acc,
    arg_max(struct_pack(d := entry_date, v := debit), id)
      FILTER (WHERE e = 'beneficiary disbursal' AND a = 'loan account principal') AS disb,
    arg_max(struct_pack(a := account, r := success_ref), id) FILTER (WHERE e = 'beneficiary disbursal' AND h = 'dealer')
      AS dealer,
    arg_max(struct_pack(c := credit), id) FILTER (WHERE e = 'beneficiary disbursal' AND h = 'interest income') AS subv,
    arg_max(struct_pack(d := due_date), id) FILTER (WHERE a = 'register drawdown nach') AS nach
  FROM dl GROUP BY sublan_id, drawdown_id)
SELECT sublan_id, drawdown_id,
  CAST(row_number() OVER (PARTITION BY sublan_id ORDER BY drawdown_id) AS INTEGER) AS row_num,
  CASE WHEN op IS NOT NULL THEN op.d ELSE op_inst END AS open_date,
  CASE WHEN op IS NOT NULL THEN op.c WHEN op_inst IS NOT NULL THEN disb.v END AS open_amount,
  acc.d AS accrual_date, disb.d AS drawdown_disbursal_date, disb.v AS drawdown_disbursal_amount,
  dealer.a AS dealer, dealer.r AS success_ref, subv.c AS dealer_subvention, nach.d AS nach_date,
  CAST(nach.d + INTERVAL 5 DAY AS DATE) AS nach_max_date
FROM g
"""

LOAN_DRAWDOWN_STATUS_SQL = DRAWDOWN_LEGS + """
, g AS (
  SELECT sublan_id, drawdown_id,
    arg_max(a, id) FILTER (WHERE h = 'drawdown nach') AS nach_leg,
    count(*) FILTER (WHERE h = 'drawdown nach') AS n_nach,
    max(CASE WHEN h = 'drawdown' AND a = 'close drawdown' THEN 1 ELSE 0 END) AS closed,
    max(CASE WHEN h = 'drawdown onhold' AND a = 'open drawdown onhold' THEN 1 ELSE 0 END) AS onhold,
    max(CASE WHEN t = 'nach update' AND e = 'receipt' THEN 1 ELSE 0 END) AS ok,
    max(CASE WHEN t = 'nach update' AND e = 'drawdown nach not presented' THEN 1 ELSE 0 END) AS soft,
    max(CASE WHEN t = 'nach update' AND e = 'bounce' THEN 1 ELSE 0 END) AS bounce
  FROM dl GROUP BY sublan_id, drawdown_id)
SELECT sublan_id, drawdown_id,
  CASE WHEN n_nach > 0 THEN CASE nach_leg WHEN 'register drawdown nach' THEN 'Disbursed'
                                          WHEN 'open drawdown nach' THEN 'Instalment Posted'
                                          WHEN 'close drawdown nach' THEN 'NACH Presented' END
       WHEN closed = 1 THEN 'Closed' WHEN onhold = 1 THEN 'Onhold' END AS drawdown_status,
  CASE WHEN ok = 1 THEN 'Success' WHEN soft = 1 THEN 'Soft Bounce' WHEN bounce = 1 THEN 'Bounce'
       ELSE 'Not Processed' END AS nach_status
FROM g
"""

LOAN_MANDATE_TERMS_SQL = """
WITH loans AS (SELECT DISTINCT object_id AS sublan_id FROM sublan WHERE coll_id = 'sublan'),
core AS (
  SELECT object_id AS sublan_id,
    max(CASE WHEN meta_key = 'nach_id' THEN meta_value END) AS nach_id,
    max(CASE WHEN meta_key = 'nach_max_amount' THEN meta_value END) AS nach_max_amount,
    max(CASE WHEN meta_key = 'agreement_id' THEN meta_value END) AS agreement_id,
    max(CASE WHEN meta_key = 'ops_process_id' THEN meta_value END) AS ops_process_id
  FROM sublan WHERE coll_type = 'core' GROUP BY object_id),
t AS (SELECT l.sublan_id, c.nach_id, c.nach_max_amount, coalesce(c.agreement_id, c.ops_process_id) AS g
      FROM loans l LEFT JOIN core c USING (sublan_id))
SELECT t.sublan_id, t.nach_id,
  (SELECT max(meta_value) FROM sublan_collection s WHERE s.object_id = t.nach_id AND s.reference_id = t.sublan_id
   AND s.coll_type = 'nach' AND s.meta_key = 'nach_status') AS nach_status,
  (SELECT max(meta_value) FROM sublan_collection s WHERE s.object_id = t.nach_id AND s.reference_id = t.sublan_id
   AND s.coll_type = 'nach' AND s.meta_key = 'nach_umrn') AS nach_umrn,
  (SELECT max(meta_value) FROM sublan_collection s WHERE s.object_id = t.nach_id AND s.reference_id = t.sublan_id
   AND s.coll_type = 'nach' AND s.meta_key = 'nach_mandate_id') AS nach_mandate_id,
  (SELECT max(meta_value) FROM sublan_collection s WHERE s.object_id = t.nach_id AND s.reference_id = t.sublan_id
   AND s.coll_type = 'nach' AND s.meta_key = 'nach_process') AS nach_process,
  (SELECT max(meta_value) FROM sublan_collection s WHERE s.object_id = t.nach_id AND s.reference_id = t.sublan_id
   AND s.coll_type = 'nach' AND s.meta_key = 'nach_frequency') AS nach_frequency,
  t.nach_max_amount,
  (SELECT max(meta_value) FROM sublan_collection s WHERE s.object_id = t.g AND s.reference_id = t.sublan_id
   AND s.coll_type = 'agreement' AND s.meta_key = 'agreement_process') AS agreement_process,
  (SELECT max(meta_value) FROM sublan_collection s WHERE s.object_id = t.g AND s.reference_id = t.sublan_id
   AND s.coll_type = 'agreement' AND s.meta_key = 'agreement_created_date') AS agreement_created_date
FROM t
"""

LOAN_COLLECTION_EFFICIENCY_SQL = LEDGER_SPINE + f"""
SELECT obs_month, count(*) AS loans, CAST(sum(b) AS DECIMAL(32,2)) AS billed, CAST(sum(r) AS DECIMAL(32,2)) AS received,
  CASE WHEN sum(b) <> 0 THEN CAST(sum(r) AS DOUBLE) / CAST(sum(b) AS DOUBLE) END AS collection_ratio
FROM (
  SELECT sublan_id, obs_month,
    coalesce(sum(CASE WHEN in_month AND a = 'loan account monthly instalment' AND e IN {INST_SETS}
                      THEN debit - credit END), 0) AS b,
    coalesce(sum(CASE WHEN in_month AND h = 'bank' THEN debit END), 0) AS r
  FROM sl GROUP BY sublan_id, obs_month)
GROUP BY obs_month
"""

BUCKETS = """
, b AS (
  SELECT sublan_id, obs_month, dpd_days,
    CASE WHEN dpd_days <= 0 THEN 0 WHEN dpd_days <= 30 THEN 1 WHEN dpd_days <= 60 THEN 2 WHEN dpd_days <= 90 THEN 3
         WHEN dpd_days <= 120 THEN 4 WHEN dpd_days <= 150 THEN 5 WHEN dpd_days <= 180 THEN 6 WHEN dpd_days <= 270 THEN 7
         WHEN dpd_days <= 365 THEN 8 WHEN dpd_days <= 450 THEN 9 WHEN dpd_days <= 540 THEN 10 ELSE 11 END AS idx
  FROM grace),
names AS (SELECT * FROM (VALUES (0, 'Regular'), (1, '1-30'), (2, '31-60'), (3, '61-90'), (4, '91-120'),
  (5, '121-150'), (6, '151-180'), (7, '181-270'), (8, '271-365'), (9, '366-450'), (10, '451-540'), (11, '541+'))
  v(i, name)),
bl AS (SELECT b.*, lag(idx) OVER (PARTITION BY sublan_id ORDER BY obs_month) AS prev FROM b),
buckets AS (
  SELECT bl.sublan_id, bl.obs_month, CAST(bl.dpd_days AS INTEGER) AS dpd_days, n1.name AS dpd_bucket,
    CAST(bl.idx AS INTEGER) AS bucket_index, coalesce(n2.name, '') AS previous_dpd,
    CASE WHEN bl.prev IS NULL OR bl.prev = bl.idx THEN 'stable' WHEN bl.idx > bl.prev THEN 'flow'
         WHEN bl.idx = 0 THEN 'normalize' ELSE 'Roll Back' END AS dpd_movement
  FROM bl JOIN names n1 ON n1.i = bl.idx LEFT JOIN names n2 ON n2.i = bl.prev)
"""

LOAN_DPD_BUCKETS_SQL = GRACE_STATE + BUCKETS + "SELECT * FROM buckets"

DPD_ROLL_RATES_SQL = GRACE_STATE + BUCKETS + """
, c AS (SELECT obs_month, previous_dpd AS from_bucket, dpd_bucket AS to_bucket, count(*) AS loans
        FROM buckets GROUP BY ALL)
SELECT *, CAST(loans AS DOUBLE) / sum(loans) OVER (PARTITION BY obs_month, from_bucket) AS share FROM c
"""

LOAN_RELEVANT_PRINCIPAL_SQL = GRACE_STATE + f"""
, ms AS (
  SELECT sublan_id, obs_month,
    {_sum(f"a = 'loan account monthly instalment' AND e IN {INST_SETS}", "debit - credit")} AS instalment
  FROM sl GROUP BY sublan_id, obs_month),
cum AS (SELECT sublan_id, obs_month, sum(instalment) OVER (PARTITION BY sublan_id ORDER BY obs_month
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_instalment FROM ms),
j AS (SELECT c.sublan_id, c.obs_month, c.cum_instalment, g.closing_instalment, g.closing_principal,
        CAST(c.cum_instalment - g.closing_instalment AS DECIMAL(38,2)) AS instalment_consumed
      FROM cum c JOIN grace g USING (sublan_id, obs_month))
SELECT sublan_id, obs_month, instalment_consumed,
  CAST((SELECT j2.closing_principal FROM j j2 WHERE j2.sublan_id = j.sublan_id
        AND j2.cum_instalment <= j.instalment_consumed ORDER BY j2.obs_month DESC LIMIT 1) AS DECIMAL(22,2))
    AS relevant_principal
FROM j
"""

LEDGER_INGEST_SQL = """
SELECT DISTINCT *, lower(trim(head)) AS norm_head, lower(trim(entry_set)) AS norm_entry_set,
  lower(trim(account)) AS norm_account
FROM loan_entries
WHERE id IS NOT NULL AND sublan_id IS NOT NULL AND entry_date IS NOT NULL AND (debit IS NOT NULL OR credit IS NOT NULL)
"""

DRAWDOWN_DATASET_SQL = "WITH d AS (" + LOAN_DRAWDOWNS_SQL + "), s AS (" + LOAN_DRAWDOWN_STATUS_SQL + """)
SELECT d.*, s.drawdown_status, s.nach_status FROM d JOIN s USING (sublan_id, drawdown_id)
"""

LEDGER_TRIAL_BALANCE_SQL = """
WITH legs AS (SELECT DISTINCT id, entry_date, lower(trim(head)) AS head, lower(trim(account)) AS account, debit, credit
              FROM loan_entries),
m AS (SELECT strftime(entry_date, '%Y%m') AS month, head, account, sum(debit) AS debit, sum(credit) AS credit
      FROM legs GROUP BY ALL)
SELECT month, head, account,
       CAST(coalesce((SELECT sum(e.debit - e.credit) FROM m e
                      WHERE e.head = m.head AND e.account = m.account AND e.month < m.month), 0) AS DECIMAL(38,2)) AS opening_balance,
       CAST(debit AS DECIMAL(38,2)) AS debit, CAST(credit AS DECIMAL(38,2)) AS credit,
       CAST((SELECT sum(e.debit - e.credit) FROM m e
             WHERE e.head = m.head AND e.account = m.account AND e.month <= m.month) AS DECIMAL(38,2)) AS closing_balance
FROM m
"""

ASSET_QUALITY_REPORT_SQL = GRACE_STATE + """
, partner AS (
  SELECT object_id AS sublan_id,
    CASE WHEN count(*) FILTER (coll_type = 'core' AND meta_key = 'product_id' AND meta_value IS NOT NULL) > 0
      THEN max(meta_value) FILTER (coll_type = 'core' AND meta_key = 'nbfc')
      ELSE max(meta_value) FILTER (coll_type = 'sublan' AND meta_key = 'nbfc') END AS nbfc
  FROM sublan WHERE coll_id = 'sublan' GROUP BY object_id),
classes AS (
  SELECT obs_month, CASE WHEN trim(nbfc) <> '' THEN nbfc END AS nbfc,
    CASE WHEN dpd_days <= 30 THEN 'Standard' WHEN dpd_days <= 60 THEN 'SMA1' WHEN dpd_days <= 90 THEN 'SMA2'
      WHEN dpd_days <= 365 THEN 'SubStandard' ELSE 'Doubtful' END AS loan_quality,
    count(*) AS loans, CAST(sum(closing_principal) AS DECIMAL(38,2)) AS principal
  FROM grace LEFT JOIN partner USING (sublan_id) GROUP BY ALL)
SELECT *, CAST(principal AS DOUBLE) / nullif(CAST(sum(principal) OVER (PARTITION BY obs_month, nbfc) AS DOUBLE), 0) AS principal_share
FROM classes
"""

COLLECTION_FORECAST_SQL = f"""
WITH terms AS ({LOAN_TERMS_AS_OF_SQL}),
loans AS (
  SELECT date_trunc('month', next_instalment_due_date) AS due, instalments_left AS n, next_instalment_amount AS amount
  FROM terms WHERE sublan_id NOT IN (SELECT sublan_id FROM loan_entries WHERE lower(trim(account)) = 'closed')
  QUALIFY row_number() OVER (PARTITION BY sublan_id ORDER BY obs_month DESC) = 1),
months AS (
  SELECT strftime(due + to_months(CAST(k AS INTEGER)), '%Y%m') AS due_month, amount
  FROM loans, unnest(range(n)) AS t(k) WHERE due IS NOT NULL AND amount IS NOT NULL)
SELECT due_month, count(*) AS loans, CAST(sum(amount) AS DECIMAL(38,2)) AS expected_amount
FROM months WHERE due_month > '202312' GROUP BY due_month
"""
