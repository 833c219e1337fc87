-- Strict whole-file verdict per attendance file.
WITH rec AS (SELECT DISTINCT ON (file_id, record_no) * FROM upload_record WHERE file_kind = 'attendance'),
head AS (
  SELECT file_id, (len(cells) = 2 AND cells[1] IN ('matric_no', chr(65279) || 'matric_no') AND cells[2] = 'status') AS ok
  FROM rec WHERE record_no = 1
), per_file AS (
  SELECT file_id, first(session_id) FILTER (WHERE session_id IS NOT NULL) AS session_id,
         count(*) FILTER (WHERE record_no >= 2) AS data_records,
         count(*) FILTER (WHERE record_no >= 2 AND NOT coalesce(cells[2] IN ('Present', 'Absent'), false)) AS bad
  FROM rec GROUP BY file_id
)
SELECT p.file_id, p.session_id, p.data_records, coalesce(h.ok, false) AS header_ok,
       CASE WHEN coalesce(h.ok, false) THEN p.bad END AS bad_status,
       coalesce(h.ok, false) AND p.bad = 0 AS accepted
FROM per_file p LEFT JOIN head h USING (file_id)
