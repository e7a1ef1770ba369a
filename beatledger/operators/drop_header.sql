-- uses: split_fields
SELECT * FROM split_fields WHERE first_field <> 'ID'
