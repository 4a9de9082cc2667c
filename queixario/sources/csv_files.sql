-- Each (id, content) of csv_input with its header cells, its data records, and whether it is readable.
WITH decoded AS (
    SELECT
        id,
        array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content) || '0D0A', '..')], '')
            AS text
    FROM csv_input
),
cut AS (
    SELECT
        id,
        regexp_full_match(text, '(("([^"]|"")*")?([^";\n][^;\n]*)?[;\n])*') AS quotes_close,
        [
            regexp_extract_all(regexp_replace(line, '\r?\n$', ';'), '(("([^"]|"")*")?([^";][^;]*)?);', 1)
            FOR line IN regexp_extract_all(
                text, '(("([^"]|"")*")?([^";\n][^;\n]*)?;)*("([^"]|"")*")?([^";\n][^;\n]*)?\n'
            )
            IF NOT regexp_full_match(line, '\r?\n')
        ] AS written
    FROM decoded
),
unquoted AS (
    SELECT
        id,
        quotes_close,
        [
            [
                CASE WHEN cell NOT LIKE '"%' THEN cell ELSE
                    replace(regexp_extract(cell, '^"(([^"]|"")*)"', 1), '""', '"')
                    || regexp_replace(cell, '^"([^"]|"")*"', '')
                END
                FOR cell IN record
            ]
            FOR record IN written
        ] AS lines
    FROM cut
)
SELECT
    id,
    coalesce(quotes_close AND list_max([len(line) FOR line IN lines]) = len(lines[1]), false) AS readable,
    lines[1] AS header,
    [cell FOR cell IN header IF trim(cell, ' ') <> '' AND trim(cell, ' ') NOT LIKE 'Unnamed%'] AS real_cells,
    [
        CASE WHEN cell IN real_cells THEN
            lower(trim(regexp_replace(
                regexp_replace(
                    translate(strip_accents(cell), 'ªº¹²³' || chr(160), 'ao123 '), '[^\x00-\x7F]', '', 'g'
                ),
                '[^A-Za-z0-9]+', '_', 'g'
            ), '_'))
        END
        FOR cell IN header
    ] AS names,
    CASE WHEN readable THEN lines[2:] ELSE [] END AS records
FROM unquoted
