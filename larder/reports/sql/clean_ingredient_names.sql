-- with: cleaned_names
SELECT raw_name, clean_name FROM cleaned_names SEMI JOIN items USING (raw_name)
