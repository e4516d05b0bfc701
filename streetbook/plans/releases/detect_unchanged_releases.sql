SELECT archive_path, feed_id, sha256(archive_bytes) AS sha256,
       lag(archive_path) OVER feed AS previous_path,
       coalesce(archive_bytes = lag(archive_bytes) OVER feed, false) AS unchanged
FROM release_archives
WINDOW feed AS (PARTITION BY feed_id ORDER BY fetched_at, archive_path)
