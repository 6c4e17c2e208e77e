-- The copy equals the source.
SELECT * FROM source_rows
