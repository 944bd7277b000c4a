-- The landed ledgers whose range ends a whole range behind the head.
SELECT * FROM (${stellar_ledgers})
WHERE range_start + 719 <= (SELECT max(sequence) - 720 FROM xlm_ledgers)
