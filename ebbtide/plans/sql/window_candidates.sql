-- Every account under each churn window that a job uses, with all that the sample's rules look at.
WITH windows(window_start, window_end) AS (
    VALUES (DATE '2019-08-01', DATE '2019-09-01'),
           (DATE '2019-09-01', DATE '2019-10-01'),
           (DATE '2019-10-01', DATE '2019-11-01'),
           (DATE '2019-01-01', DATE '2019-10-02'),
           (DATE '2019-01-01', DATE '2019-11-01')
), labelled AS (
    SELECT DISTINCT window_start, window_end, user_id, login_last_ts,
           CASE WHEN login_last_ts >= window_start AND login_last_ts < window_end THEN 1
                WHEN login_first_ts < window_start - 30 AND login_last_ts > window_end + 30 THEN 0
           END AS is_churned,
           ('0x' || md5('42:anchor:' || user_id)[:8])::BIGINT / 4294967296 AS draw
    FROM accounts, windows
    WHERE project_id = 1234
), anchored AS (
    SELECT window_start, window_end, user_id, is_churned,
           CASE is_churned WHEN 1 THEN login_last_ts::DATE
                WHEN 0 THEN window_start + floor((window_end - window_start - 1) * draw + 0.5)::INT
           END AS login_last_dt
    FROM labelled
)
SELECT a.* REPLACE (a.user_id::VARCHAR AS user_id), s.*, p.*
FROM anchored a,
     LATERAL (SELECT count(*) > 0 AS has_snapshot, max(level) AS level
              FROM level_snapshots WHERE user_id = a.user_id AND snap_dt = a.login_last_dt) s,
     LATERAL (SELECT coalesce(sum(pay_amt), 0) AS donate_total, count(*) > 0 AS has_payment
              FROM payment_log
              WHERE global_user_id = a.user_id AND project_id IN (10, 20, 30) AND log_dt <= a.login_last_dt) p
