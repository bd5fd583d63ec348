WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100 AND first_page < page_id THEN first_page END AS refers_to FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
    replace(replace(replace(replace(coalesce(nullif(url, ''), 'about:blank'),
        ' ', '%20'), chr(9), '%09'), chr(13), '%0D'), chr(10), '%0A') AS target_uri
FROM linked
