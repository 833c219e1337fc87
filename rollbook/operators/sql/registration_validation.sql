-- Field checks of every registration record, all failures in order, joined by '; '.
-- The chr() list is the set of characters Python's str.strip() removes.
WITH rec AS (SELECT DISTINCT ON (file_id, record_no) * FROM upload_record WHERE file_kind = 'registration'),
head AS (
  SELECT file_id, list_transform(cells, lambda x: CASE WHEN starts_with(x, chr(65279)) THEN x[2:] ELSE x END) AS h
  FROM rec WHERE record_no = 1
), pos AS (
  SELECT file_id,
    CASE WHEN list_position(list_reverse(h), 'matric_no') > 0 THEN len(h) + 1 - list_position(list_reverse(h), 'matric_no') END AS p_m,
    CASE WHEN list_position(list_reverse(h), 'full_name') > 0 THEN len(h) + 1 - list_position(list_reverse(h), 'full_name') END AS p_n,
    CASE WHEN list_position(list_reverse(h), 'email') > 0 THEN len(h) + 1 - list_position(list_reverse(h), 'email') END AS p_e,
    CASE WHEN list_position(list_reverse(h), 'programme') > 0 THEN len(h) + 1 - list_position(list_reverse(h), 'programme') END AS p_p,
    CASE WHEN list_position(list_reverse(h), 'level') > 0 THEN len(h) + 1 - list_position(list_reverse(h), 'level') END AS p_l,
    CASE WHEN list_position(list_reverse(h), 'username') > 0 THEN len(h) + 1 - list_position(list_reverse(h), 'username') END AS p_u,
    CASE WHEN list_position(list_reverse(h), 'password') > 0 THEN len(h) + 1 - list_position(list_reverse(h), 'password') END AS p_w,
    CASE WHEN list_position(list_reverse(h), 'courses') > 0 THEN len(h) + 1 - list_position(list_reverse(h), 'courses') END AS p_c
  FROM head
), complete AS (
  SELECT * FROM pos WHERE p_m IS NOT NULL AND p_n IS NOT NULL AND p_e IS NOT NULL AND p_p IS NOT NULL
    AND p_l IS NOT NULL AND p_u IS NOT NULL AND p_w IS NOT NULL AND p_c IS NOT NULL
), v AS (
  SELECT r.file_id, r.record_no,
    trim(coalesce(r.cells[p_m], ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS m,
    trim(coalesce(r.cells[p_n], ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS n,
    trim(coalesce(r.cells[p_e], ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS e,
    trim(coalesce(r.cells[p_p], ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS p,
    trim(coalesce(r.cells[p_l], ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS l,
    trim(coalesce(r.cells[p_u], ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS u,
    coalesce(r.cells[p_w], '') AS w,
    list_filter(list_transform(string_split(coalesce(r.cells[p_c], ''), ';'), lambda x: trim(x, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))), lambda x: x <> '') AS codes
  FROM rec r JOIN complete USING (file_id) WHERE r.record_no >= 2
), msgs AS (
  SELECT file_id, record_no, list_filter([
    CASE WHEN m = '' THEN 'matric_no is required' END,
    CASE WHEN n = '' THEN 'full_name is required' END,
    CASE WHEN NOT contains(e, '@') THEN 'email looks invalid' END,
    CASE WHEN p = '' THEN 'programme is required' END,
    CASE WHEN NOT regexp_matches(l, '^[+-]?[0-9]+$') THEN 'level must be a number'
         WHEN TRY_CAST(l AS BIGINT) IN (100, 200, 300, 400, 500) IS NOT TRUE THEN 'level must be one of [100, 200, 300, 400, 500]' END,
    CASE WHEN u = '' THEN 'username is required' END,
    CASE WHEN length(w) < 6 THEN 'password must be at least 6 characters' END,
    CASE WHEN len(codes) = 0 THEN 'at least one course is required' END
  ], lambda x: x IS NOT NULL) AS lst
  FROM v
)
SELECT file_id, record_no, len(lst) = 0 AS valid, CASE WHEN len(lst) > 0 THEN array_to_string(lst, '; ') END AS errors
FROM msgs
