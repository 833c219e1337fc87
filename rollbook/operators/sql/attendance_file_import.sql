-- One outcome per data record of every attendance file.
-- The chr() list is the set of characters Python's str.strip() removes.
WITH rec AS (SELECT DISTINCT ON (file_id, record_no) * FROM upload_record WHERE file_kind = 'attendance'),
head AS (
  SELECT file_id, list_transform(cells, lambda x: CASE WHEN starts_with(x, chr(65279)) THEN x[2:] ELSE x END) AS h
  FROM rec WHERE record_no = 1
), pos AS (
  SELECT file_id,
    CASE WHEN list_position(list_reverse(h), 'matric_no') > 0 THEN len(h) + 1 - list_position(list_reverse(h), 'matric_no') END AS p_no,
    CASE WHEN list_position(list_reverse(h), 'matric_number') > 0 THEN len(h) + 1 - list_position(list_reverse(h), 'matric_number') END AS p_num,
    CASE WHEN list_position(list_reverse(h), 'status') > 0 THEN len(h) + 1 - list_position(list_reverse(h), 'status') END AS p_st
  FROM head
), v AS (
  SELECT r.file_id, r.record_no, r.session_id,
    trim(coalesce(CASE WHEN p_no IS NOT NULL AND coalesce(r.cells[p_no], '') <> '' THEN r.cells[p_no] END, r.cells[p_num], ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS matric,
    trim(coalesce(r.cells[p_st], ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS status
  FROM rec r LEFT JOIN pos USING (file_id) WHERE r.record_no >= 2
), e AS (
  SELECT v.*,
    CASE WHEN matric = '' THEN 'missing matric_no'
         WHEN NOT EXISTS (SELECT 1 FROM student s WHERE s.matric_no = v.matric) THEN 'matric_no not found'
         WHEN status NOT IN ('Present', 'Absent') THEN 'Invalid status ''' || status || '''. Allowed values: [''Absent'', ''Present'']'
         WHEN NOT EXISTS (SELECT 1 FROM attendance_session a WHERE a.session_id = v.session_id)
           THEN 'Session ' || coalesce(CAST(session_id AS VARCHAR), 'None') || ' does not exist. Cannot mark attendance.'
    END AS error
  FROM v
)
SELECT file_id, record_no, session_id, matric AS matric_no, error IS NULL AS ok, error FROM e
