-- Text with spaces for line feeds; a lone line feed is empty.
CASE WHEN $1 = chr(10) THEN '' ELSE replace($1, chr(10), ' ') END
