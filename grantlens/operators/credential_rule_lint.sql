-- Line profile of every credential-rule file.
WITH lines AS (
  SELECT file_id, trim(regexp_replace(x, '^\s+|\s+$', '', 'g')) AS line FROM (SELECT file_id, unnest(string_split(body, chr(10))) AS x FROM pass_files)
), k AS (
  SELECT file_id, CASE WHEN line = '' THEN 'blank' WHEN line[1] = '#' THEN 'comment'
                       WHEN len(string_split(line, ':')) < 5 THEN 'malformed' ELSE 'rule' END AS kind,
         list_contains(string_split(line, ':')[1:4], '*') AS wild FROM lines
)
SELECT p.file_id, count(k.kind)::BIGINT AS lines, count(*) FILTER (WHERE kind = 'blank')::BIGINT AS blank,
       count(*) FILTER (WHERE kind = 'comment')::BIGINT AS comments, count(*) FILTER (WHERE kind = 'malformed')::BIGINT AS malformed,
       count(*) FILTER (WHERE kind = 'rule')::BIGINT AS rules, count(*) FILTER (WHERE kind = 'rule' AND wild)::BIGINT AS wildcard_rules
FROM pass_files p LEFT JOIN k ON k.file_id = p.file_id GROUP BY p.file_id
