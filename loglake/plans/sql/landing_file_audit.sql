SELECT file_name,
       CASE WHEN c.size_bytes IS NULL THEN 'uncommitted'
            WHEN f.size_bytes IS NULL THEN 'missing'
            WHEN f.size_bytes <> c.size_bytes THEN 'resized'
            WHEN f.size_bytes = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       f.size_bytes AS listed_bytes, c.size_bytes AS committed_bytes, count(line_no) AS line_count
FROM landing_files AS f
FULL JOIN (SELECT DISTINCT * FROM landing_commits) AS c USING (file_name)
LEFT JOIN landing_lines USING (file_name)
GROUP BY ALL
