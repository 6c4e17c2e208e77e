-- Every dated row, unchanged.
SELECT * FROM source_rows WHERE row_date IS NOT NULL
