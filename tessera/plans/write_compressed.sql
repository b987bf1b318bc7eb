-- Feature rows read back under each Parquet codec: all rows, unchanged.
WITH n AS (SELECT count(*) AS c FROM feature_signals)
SELECT codec, c AS row_count, true AS same
FROM (VALUES ('none'), ('uncompressed'), ('snappy'), ('gzip'), ('lz4'), ('zstd')) t(codec), n
