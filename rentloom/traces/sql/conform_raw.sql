-- uses: typed_extracts
SELECT * FROM typed_extracts
