SELECT member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM json_objects, json_each(object) AS member
GROUP BY ALL
