-- Share of each day's new page viewers seen again on later days.
WITH d AS (
    SELECT DISTINCT user_id, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day
    FROM user_behavior WHERE behavior = 'pv'
), f AS (
    SELECT user_id, min(day) AS cohort_day FROM d GROUP BY 1
), s AS (
    SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY 1
)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention_rate
FROM d JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_users
