SELECT * REPLACE (
    try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
    try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date)
FROM hist_tournaments
WHERE tournament_id <> 'WC-2026'
UNION ALL
SELECT 'WC-2026', '2026 Grand Cup', 2026, DATE '2026-06-11', DATE '2026-07-19',
       'Norvia / Selland / Torara', 'FR Quelmora', 48
