"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           max(page_id) OVER (PARTITION BY payload) AS last_id,
           payload_bytes >= 1000 AND page_id < last_id AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, last_id, NULL) AS refers_to
FROM payloads
"""
