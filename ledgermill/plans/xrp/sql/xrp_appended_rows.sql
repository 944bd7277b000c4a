-- The parsed rows that the legacy incremental rule keeps: those beyond every earlier load's days.
WITH
    loaded AS (${xrp_loaded_rows}),
    reach AS (SELECT load_no, max(date) AS date FROM loaded GROUP BY load_no)
SELECT * FROM loaded
WHERE NOT EXISTS (
    SELECT 1 FROM reach WHERE reach.load_no < loaded.load_no AND reach.date >= loaded.date
)
