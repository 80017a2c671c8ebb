"""DuckDB reference queries for the file listing jobs in ``deliveries``."""

LIST_CSV_FILES = """
SELECT file_id, file.file_name, (strlen(header_text) + 1 + coalesce(body_bytes, 0))::BIGINT AS size_bytes,
       table_name IS NOT NULL AS registered,
       'datasets/' || coalesce(table_name, replace(lower(file.file_name), '.csv', '_parquet')) AS table_key
FROM landing_files file
LEFT JOIN dataset_registry registry ON registry.file_name = lower(file.file_name)
LEFT JOIN (SELECT file_id, sum(strlen(record_text) + 1) AS body_bytes FROM landing_records GROUP BY 1) USING (file_id)
WHERE folder = 'landing' AND mime_type = 'text/csv' AND NOT trashed"""

VOLUME_PER_TABLE = f"""
SELECT table_key, count(*) AS n_files, count(*) FILTER (NOT registered) AS n_unregistered,
       sum(size_bytes)::BIGINT AS size_bytes
FROM ({LIST_CSV_FILES}) GROUP BY table_key"""
