WITH weeks AS (
    SELECT DISTINCT ip, date_trunc('week', event_time)::DATE AS week FROM lake_sightings
), cohorts AS (
    SELECT ip, min(week) AS cohort, count(*) OVER (PARTITION BY min(week)) AS cohort_ips
    FROM weeks
    GROUP BY ip
)
SELECT cohort::VARCHAR AS cohort_week, ((week - cohort) // 7)::INTEGER AS weeks_later, cohort_ips,
       count(*) AS active_ips, count(*) / cohort_ips AS retention
FROM weeks JOIN cohorts USING (ip)
GROUP BY cohort, week, cohort_ips
