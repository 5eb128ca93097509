-- The validated member event log of the three membership exports, one row per distinct
-- (source, line_no): visits are washes at created_at, notices are churn_type at midnight of
-- churn_date, purchases are transaction_category at created_at. Rows without an id, with an
-- unreadable time or with a type outside the six codes are left out.
WITH raw_events AS (
    SELECT 'visit' AS source, 0 AS src_rank, line_no, membership_id,
           try_strptime(regexp_replace(created_at, ' +', ' ', 'g'), '%m/%d/%Y %I:%M %p') AS ts,
           'wash' AS event_type
    FROM (SELECT DISTINCT line_no, membership_id, created_at FROM visit_log)
    UNION ALL
    SELECT 'notice', 1, line_no, membership_id, try_strptime(churn_date, '%m/%d/%Y'), churn_type
    FROM (SELECT DISTINCT line_no, membership_id, churn_date, churn_type FROM churn_notices)
    UNION ALL
    SELECT 'membership', 2, line_no, membership_id,
           try_strptime(regexp_replace(created_at, ' +', ' ', 'g'), '%m/%d/%Y %I:%M %p'),
           transaction_category
    FROM (SELECT DISTINCT line_no, membership_id, created_at, transaction_category FROM membership_txns)
),
member_events AS (
    SELECT source, src_rank, line_no, membership_id, ts, event_type,
           CAST(CASE event_type WHEN 'new membership' THEN 1 WHEN 'rejoin membership' THEN 2
                WHEN 'renewed membership' THEN 3 WHEN 'wash' THEN 4 WHEN 'expired' THEN 5
                WHEN 'terminated' THEN 6 END AS SMALLINT) AS code
    FROM raw_events
    WHERE membership_id IS NOT NULL AND membership_id <> '' AND ts IS NOT NULL
      AND event_type IN ('new membership', 'rejoin membership', 'renewed membership', 'wash',
                         'expired', 'terminated')
),
ordered_events AS (
    SELECT *,
           row_number() OVER w - 1 AS pos,
           count(*) OVER (PARTITION BY membership_id) AS n_events,
           lag(ts) OVER w AS prev_ts,
           last_value(event_type) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_type
    FROM member_events
    WINDOW w AS (PARTITION BY membership_id ORDER BY ts, src_rank, line_no)
),
member_cutoff AS (
    SELECT greatest(coalesce(max(ts), TIMESTAMP '2000-01-01'), TIMESTAMP '2000-01-01') AS last_ts,
           greatest(coalesce(max(ts), TIMESTAMP '2000-01-01'), TIMESTAMP '2000-01-01') - INTERVAL 30 DAY AS cutoff
    FROM member_events
),
censored_events AS (
    SELECT *, CASE WHEN last_type = 'terminated' THEN n_events - 1 ELSE n_before_cutoff END AS n_kept
    FROM (
        SELECT o.*, c.cutoff, CASE WHEN last_type = 'terminated' THEN 1 ELSE 0 END AS label,
               sum(CASE WHEN o.ts < c.cutoff THEN 1 ELSE 0 END) OVER (PARTITION BY membership_id) AS n_before_cutoff,
               CAST(CASE WHEN prev_ts IS NULL THEN 0
                    ELSE trunc(date_diff('microsecond', prev_ts, ts) / 1000000) END AS BIGINT) AS gap_s
        FROM ordered_events o, member_cutoff c
    ) t
    WHERE last_type <> 'expired'
      AND ((last_type = 'terminated' AND pos < n_events - 1)
           OR (last_type <> 'terminated' AND ts < cutoff))
),
prepared_events AS (
    SELECT * FROM censored_events WHERE n_kept >= 10
),
gap_range AS (
    SELECT CAST(min(gap_s) AS DOUBLE) AS lo, CAST(max(gap_s) AS DOUBLE) AS hi FROM prepared_events
)
