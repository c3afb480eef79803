-- First matching rule line of the request's rule file, for requests without a password.
WITH lines AS (
  SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY pos) AS line_no, regexp_replace(x, '^\s+|\s+$', '', 'g') AS line
  FROM (SELECT file_id, unnest(string_split(body, chr(10))) AS x, unnest(range(len(string_split(body, chr(10))))) AS pos FROM pass_files)
), rules AS (
  SELECT file_id, line_no, string_split(line, ':') AS f FROM lines WHERE line <> '' AND line[1] <> '#' AND len(string_split(line, ':')) >= 5
), req AS (SELECT * FROM tool_requests WHERE password = '' AND rules_file IS NOT NULL)
SELECT q.request_id, min(r.line_no)::BIGINT AS line_no
FROM req q LEFT JOIN rules r ON r.file_id = q.rules_file
  AND (r.f[1] = '*' OR r.f[1] = q.host) AND (r.f[2] = '*' OR r.f[2] = q.port)
  AND (r.f[3] = '*' OR r.f[3] = q.database) AND (r.f[4] = '*' OR r.f[4] = q.user)
GROUP BY q.request_id
