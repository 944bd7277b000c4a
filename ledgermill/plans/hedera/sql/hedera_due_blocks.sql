-- The landed blocks whose range ends a whole range behind the head.
SELECT * FROM (${hedera_blocks})
WHERE range_start + 3599 <= (SELECT max(number) - 3600 FROM hbar_blocks)
