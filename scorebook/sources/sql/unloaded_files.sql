-- Match files whose (path, content key) pair the load history lacks.
SELECT m.path, md5(m.content) AS content_key, m.modified_ts
FROM match_files AS m
WHERE starts_with(m.path, 'odi/json/')
  AND NOT EXISTS (
    SELECT 1 FROM load_history AS h
    WHERE h.file_name = m.path AND h.content_key = md5(m.content)
  )
