WITH records AS (
    SELECT CAST(retrieved_at AS DATE) AS day, indicator_id, country_id, country_value, date,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, obs_status, count(*) AS copies
    FROM indicator_values GROUP BY ALL
), days AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM records)
), later AS (
    SELECT r.*, d.before FROM records r JOIN days d USING (day) WHERE d.before IS NOT NULL
), earlier AS (
    SELECT r.* EXCLUDE (day), d.day FROM records r JOIN days d ON d.before = r.day
)
SELECT coalesce(l.day, e.day) AS landing_day,
       CASE WHEN coalesce(l.copies, 0) > coalesce(e.copies, 0) THEN 'added' ELSE 'missing' END AS change,
       coalesce(l.indicator_id, e.indicator_id) AS indicator_id, coalesce(l.country_id, e.country_id) AS country_id,
       coalesce(l.country_value, e.country_value) AS country_value, coalesce(l.date, e.date) AS date,
       coalesce(l.value, e.value) AS value, coalesce(l.obs_status, e.obs_status) AS obs_status,
       abs(coalesce(l.copies, 0) - coalesce(e.copies, 0)) AS copies
FROM later l FULL JOIN earlier e
  ON l.day = e.day AND l.indicator_id = e.indicator_id AND l.country_id = e.country_id AND l.country_value = e.country_value
 AND l.date = e.date AND l.value IS NOT DISTINCT FROM e.value AND l.obs_status IS NOT DISTINCT FROM e.obs_status
WHERE coalesce(l.copies, 0) <> coalesce(e.copies, 0)
