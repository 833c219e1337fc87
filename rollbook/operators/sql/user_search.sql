-- Each account's username, upper-cased, as a search term: accounts containing it, ignoring case.
WITH terms AS (SELECT DISTINCT upper(username) AS term FROM app_user WHERE username IS NOT NULL)
SELECT t.term, u.user_id, u.username, u.role, coalesce(u.status = 'active', false) AS is_active
FROM terms t JOIN app_user u ON contains(lower(coalesce(u.username, '')), lower(t.term))
