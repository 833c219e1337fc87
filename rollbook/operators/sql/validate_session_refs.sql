-- Session ids named by attendance files or requests, whether they exist, and how often.
WITH f AS (
  SELECT session_id, count(DISTINCT file_id) AS files FROM upload_record
  WHERE file_kind = 'attendance' AND session_id IS NOT NULL GROUP BY session_id
), r AS (
  SELECT args.session_id AS session_id, count(DISTINCT seq) AS requests FROM change_request
  WHERE args.session_id IS NOT NULL GROUP BY 1
), ids AS (SELECT session_id FROM f UNION SELECT session_id FROM r)
SELECT i.session_id, i.session_id IN (SELECT session_id FROM attendance_session) AS exists,
       coalesce(f.files, 0) AS files, coalesce(r.requests, 0) AS requests
FROM ids i LEFT JOIN f USING (session_id) LEFT JOIN r USING (session_id)
