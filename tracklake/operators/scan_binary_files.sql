-- Capture files under exercises/.
SELECT path, modification_time, length, content FROM capture_files WHERE starts_with(path, 'exercises/')
