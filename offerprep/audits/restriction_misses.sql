-- uses: judged_lines
WITH entries AS (
    SELECT DISTINCT lower(trim(brand, $WHITE_SPACE)) AS entry,
        array_to_string(regexp_extract_all(lower(brand), '[\p{L}\p{Nd}]+'), ' ') AS entry_words
    FROM restricted_brands WHERE entry <> ''
),
allowed AS (SELECT offer_id, lower(trim(unnest(allowed_brands), $WHITE_SPACE)) AS entry FROM offer_files),
worded AS (
    SELECT *, array_to_string(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+'), ' ') AS line_words
    FROM judged_lines WHERE NOT restricted
),
-- Every way to change one character of an entry, as what must come before and after the change.
edits AS (
    SELECT entry, left(entry, kept) AS head, substr(entry, kept + 1 + dropped) AS tail, added
    FROM entries, unnest(range(length(entry) + 1)) AS cut(kept), (VALUES (0, 1), (1, 0), (1, 1)) AS edit(dropped, added)
),
near AS (
    SELECT DISTINCT brand_key, entry
    FROM (SELECT DISTINCT brand_key FROM worded)
    JOIN edits ON length(brand_key) = length(head) + added + length(tail)
        AND starts_with(brand_key, head) AND ends_with(brand_key, tail)
),
found AS (
    SELECT offer_id, row_pos, entry, 1 AS test FROM worded JOIN entries ON brand_key = entry
    UNION ALL
    SELECT offer_id, row_pos, entry, 2
    FROM worded JOIN entries ON entry_words <> '' AND contains(' ' || line_words || ' ', ' ' || entry_words || ' ')
    UNION ALL
    SELECT offer_id, row_pos, entry, 3 FROM worded JOIN near USING (brand_key)
)
SELECT offer_id, row_pos, entry AS restricted_brand,
    ['list_spelling', 'in_description', 'near_spelling'][min(test)] AS reason
FROM found ANTI JOIN allowed USING (offer_id, entry) GROUP BY offer_id, row_pos, entry
