-- The raw event log with each minute as a number.
WITH pieces AS (
    SELECT *, regexp_extract(
        minute_text, '^ *(\d{1,9}) *(?:$|\+(?: *(\d{1,9}) *)?(?:$|\+))', ['played', 'added']
    ) AS piece
    FROM cur_events
)
SELECT * EXCLUDE (piece),
       try_cast(piece.played AS BIGINT) + coalesce(try_cast(piece.added AS BIGINT), 0)
           AS match_minute
FROM pieces
