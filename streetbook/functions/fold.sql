-- Text without case, accents and punctuation.
nullif(trim(regexp_replace(translate(
    regexp_replace(lower($1), '[\x{300}-\x{36f}]', '', 'g'),
    'áàâãäéèêëíìîïóòôõöúùûüçñ', 'aaaaaeeeeiiiiooooouuuucn'
), '[^a-z0-9]+', ' ', 'g')), '')
