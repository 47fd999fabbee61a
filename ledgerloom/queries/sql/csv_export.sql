-- The export loses nothing.
{{ clean_wide_statement }}
