WITH shares AS (
    SELECT day::DATE AS date, agent, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM lake
    WHERE day IS NOT NULL
    GROUP BY day, agent
)
SELECT coalesce(t.date, b.date + 1)::VARCHAR AS day, sum(t.n)::BIGINT AS connections,
       count(*) FILTER (b.n IS NULL) AS appeared_agents,
       count(*) FILTER (t.n IS NULL) AS vanished_agents,
       round(sum(abs(coalesce(t.share, 0) - coalesce(b.share, 0))) / 2, 9) AS drift
FROM shares AS t
FULL JOIN shares AS b ON t.date = b.date + 1 AND t.agent IS NOT DISTINCT FROM b.agent
GROUP BY ALL
HAVING count(t.n) > 0 AND count(b.n) > 0
