WITH cells AS (
    SELECT
        ingest_ord,
        unnest(['order_date', 'ship_date']) AS column_name,
        unnest([order_date, ship_date]) AS raw_text,
        unnest([order_day, ship_day]) AS valid_day
    FROM {audited_lines}
), matched AS (
    SELECT
        *,
        regexp_extract_all(raw_text, '\d+') AS parts,
        CASE
            WHEN trim(raw_text) SIMILAR TO '\d\d?-\d\d?-\d\d\d\d' THEN 'd-M-yyyy'
            WHEN trim(raw_text) SIMILAR TO '\d\d?/\d\d?/\d\d\d\d' THEN 'd/M/yyyy'
            WHEN trim(raw_text) SIMILAR TO '\d\d?\.\d\d?\.\d\d\d\d' THEN 'd.M.yyyy'
            WHEN trim(raw_text) SIMILAR TO '\d\d?-\d\d?-\d\d' THEN 'd-M-yy'
            WHEN trim(raw_text) SIMILAR TO '\d\d\d\d-\d\d-\d\d' THEN 'yyyy-MM-dd'
            WHEN trim(raw_text) SIMILAR TO '\d\d\d\d/\d\d/\d\d' THEN 'yyyy/MM/dd'
            WHEN trim(raw_text) SIMILAR TO '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d'
                AND parts[4] < '24' AND parts[5] < '60' AND parts[6] < '60'
                THEN 'yyyy-MM-dd HH:mm:ss'
        END AS form,
        CASE
            WHEN form = 'd-M-yy' THEN ['20' || parts[3], parts[2], parts[1]]
            WHEN form LIKE 'd%' THEN list_reverse(parts)
            WHEN form LIKE 'y%' THEN parts
        END::INT[] AS ymd
    FROM cells
    WHERE raw_text IS NOT NULL AND valid_day IS NULL
)
SELECT
    ingest_ord, column_name, raw_text,
    CASE WHEN repaired_date IS NOT NULL THEN form END AS matched_format,
    repaired_date
FROM (SELECT *, TRY(make_date(nullif(ymd[1], 0), ymd[2], ymd[3])) AS repaired_date FROM matched)
