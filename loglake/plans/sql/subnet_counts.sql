WITH addresses AS (
    SELECT ip, string_split(ip, '.') AS octets, unnest([1, 2, 3]) AS kept
    FROM lake_logs
    WHERE len(octets) = 4 AND list_has_all([n::VARCHAR FOR n IN range(256)], octets)
)
SELECT kept * 8 AS prefix_length,
       array_to_string(octets[:kept], '.') || repeat('.0', 4 - kept) AS network,
       count(*) AS count, count(DISTINCT ip) AS distinct_ips
FROM addresses
GROUP BY ALL
