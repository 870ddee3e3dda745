-- "takes" is the arrival that a run takes, "holds" the last one in its store afterwards, and
-- "waits" the one that the other job then still lacks.
SELECT runs.run_no, job,
       count(*) FILTER (landed.run_no = takes) AS rows_taken,
       count(corrupt_line) FILTER (landed.run_no = takes) AS malformed_rows,
       count(*) FILTER (landed.run_no <= holds) AS stored_rows,
       count(*) FILTER (landed.run_no = waits) AS waiting_rows
FROM (VALUES (1, 'compact', 1, 1, 1), (2, 'load', 1, 1, 0), (3, 'load', 2, 2, 2),
             (4, 'load', 0, 2, 2), (5, 'compact', 2, 2, 0), (6, 'compact', 0, 2, 0)
     ) AS runs(run_no, job, takes, holds, waits)
LEFT JOIN landed ON true
GROUP BY ALL
