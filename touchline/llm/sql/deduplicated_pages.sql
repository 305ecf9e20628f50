WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS keeper_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(0, 160, 5), lambda i:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i + 1:i + 5])::INT + 1]), '')
           AS payload_digest,
       CASE WHEN page_id = keeper_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(keeper_id, page_id) AS refers_to
FROM captures
