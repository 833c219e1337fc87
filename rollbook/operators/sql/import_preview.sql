-- The first ten data records of each registration file by header name, without the password.
WITH rec AS (SELECT DISTINCT ON (file_id, record_no) * FROM upload_record WHERE file_kind = 'registration'),
head AS (
  SELECT file_id, list_transform(cells, lambda x: CASE WHEN starts_with(x, chr(65279)) THEN x[2:] ELSE x END) AS h
  FROM rec WHERE record_no = 1
), pos AS (
  SELECT file_id,
    len(h) + 1 - list_position(list_reverse(h), 'matric_no') AS p_m,
    len(h) + 1 - list_position(list_reverse(h), 'full_name') AS p_n,
    len(h) + 1 - list_position(list_reverse(h), 'email') AS p_e,
    len(h) + 1 - list_position(list_reverse(h), 'programme') AS p_p,
    len(h) + 1 - list_position(list_reverse(h), 'level') AS p_l,
    len(h) + 1 - list_position(list_reverse(h), 'username') AS p_u,
    len(h) + 1 - list_position(list_reverse(h), 'courses') AS p_c
  FROM head
)
SELECT r.file_id, r.record_no, r.cells[p_m] AS matric_no, r.cells[p_n] AS full_name, r.cells[p_e] AS email,
       r.cells[p_p] AS programme, r.cells[p_l] AS level, r.cells[p_u] AS username, r.cells[p_c] AS courses
FROM rec r JOIN pos USING (file_id) WHERE r.record_no BETWEEN 2 AND 11
