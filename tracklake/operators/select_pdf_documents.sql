-- Document entries the ingest treats as PDFs.
WITH d AS (SELECT exercise_id, UNNEST(documents) AS doc, UNNEST(generate_series(0, len(documents) - 1)) AS doc_index
           FROM exercise_meta)
SELECT exercise_id, CAST(doc_index AS INTEGER) AS doc_index, doc.name AS document_name, doc.path AS path
FROM d
WHERE doc.path IS NOT NULL AND doc.path <> '' AND suffix(lower(doc.name), '.pdf')
