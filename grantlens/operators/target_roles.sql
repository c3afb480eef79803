-- Distinct trimmed, non-blank role names of each audit request.
SELECT DISTINCT request_id, trim(r) AS role_name
FROM (SELECT request_id, unnest(string_split(roles, ',')) AS r FROM tool_requests WHERE tool = 'validate')
WHERE trim(r) <> ''
