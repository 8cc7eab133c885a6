-- Rows with a borough, coordinates, an opening month and a closing date.
SELECT unique_key, exported_at FROM service_requests WHERE (CASE WHEN borough = 'Unspecified' THEN NULL ELSE borough END) IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND (CASE WHEN regexp_matches(regexp_replace(split_part(created_date, '/', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]{1,9}$') THEN CAST(regexp_replace(split_part(created_date, '/', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS INTEGER) END) IS NOT NULL AND closed_date IS NOT NULL
