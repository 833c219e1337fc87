-- Every account with whether it is active.
SELECT user_id, username, role, coalesce(status = 'active', false) AS is_active FROM app_user
