SELECT day, product, major, count, count / sum(count) OVER (PARTITION BY day) AS share
FROM (SELECT day, nullif(lower(regexp_extract(agent, '^ *([A-Za-z]+)/\d', 1)), '') AS product,
             nullif(regexp_extract(agent, '^ *[A-Za-z]+/(\d+)', 1), '') AS major, count(*) AS count
      FROM lake
      WHERE day IS NOT NULL
      GROUP BY ALL)
