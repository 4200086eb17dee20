-- Each member with the load time of the row that made it one.
SELECT dimension, member_name, min(second_sighting) AS member_since
FROM (
    SELECT dimension, member_name, kind, list(loaded_at ORDER BY loaded_at)[2] AS second_sighting
    FROM member_sightings
    GROUP BY ALL
)
WHERE second_sighting IS NOT NULL
GROUP BY ALL
