SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count DESC, ip)::INTEGER AS rank,
       ip, count, sum(count) OVER (PARTITION BY window_start)::BIGINT AS window_total
FROM (SELECT window_start, ip, count(*) AS count
      FROM topic_sightings
      WHERE window_end <= watermark
      GROUP BY ALL)
QUALIFY rank <= 3
