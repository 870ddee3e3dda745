SELECT concat(coalesce(strftime(event_time, '%Y-%m-%d %H:%M:%S'), "timestamp"), ',', ip, ',', agent)
           AS value
FROM lake
