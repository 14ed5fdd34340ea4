SELECT DISTINCT ON (user_name) user_name AS key, 'xxx-xx-xxxx' AS ssn, email, full_name, major, ts
FROM students ORDER BY user_name, ts DESC
