SELECT ip, count(*) AS count, max(event_time) AS last_seen FROM topic GROUP BY ALL
