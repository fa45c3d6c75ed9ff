"""Reference SQL (DuckDB dialect) stating what the image-table jobs return."""

IMAGE_REQUEST_DEDUP_SQL = """
SELECT request_id, any_value(received_at) AS received_at, any_value(body) AS body, any_value(source) AS source,
       count(*) AS n_copies
FROM image_requests GROUP BY request_id
"""

IMAGE_BASE64_EXPORT_SQL = """
SELECT path, to_base64(content) AS body, length(to_base64(content))::BIGINT AS n_chars FROM image_files
"""
