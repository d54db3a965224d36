-- Closed, correctly named, unprocessed files of the log directory (today 20240430).
SELECT path, file_name FROM log_files
WHERE file_name LIKE '%.log' AND strpos(file_name, '20240430') = 0
  AND file_name NOT IN (SELECT file_name FROM loaded_files)
