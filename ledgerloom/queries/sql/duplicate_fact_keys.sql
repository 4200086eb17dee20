SELECT *, (amount * (copies - 1))::DECIMAL(22, 2) AS excess_amount
FROM (SELECT *, count(*) AS copies FROM stored_facts GROUP BY ALL)
WHERE copies > 1
