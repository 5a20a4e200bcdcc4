-- Messages delivered more than once with identical key and value.
SELECT decode(key) AS slug, decode(value) AS value_text, COUNT(*) AS copies,
       MIN("offset") AS first_offset, MAX("offset") AS last_offset
FROM tick_messages GROUP BY key, value HAVING COUNT(*) >= 2
