SELECT user_name AS key, 'xxx-xx-xxxx' AS ssn, email, full_name, address, state, major, overnight,
       preferences, ts
FROM students
WHERE ts > TIMESTAMPTZ '2026-03-05 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-03-12 00:00:00+00'
