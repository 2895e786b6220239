-- Every staged file with its size and modification time.
SELECT path, length, modified_ts FROM match_files
