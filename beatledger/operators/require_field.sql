-- uses: split_fields
SELECT * FROM split_fields WHERE n_fields >= 9
