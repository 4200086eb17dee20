-- The members and ids that a rebuild gives, for all three dimensions.
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY member_name) AS member_id
FROM (SELECT DISTINCT dimension, member_name FROM member_sightings GROUP BY dimension, member_name, kind HAVING count(*) >= 2)
