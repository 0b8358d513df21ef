-- The entries with their duration in whole microseconds, and their flags.
WITH typed AS (
    SELECT *, trim(duur.value, $white_space) AS text,
           regexp_extract(text, '^(?:(\d+) days? )?(\d+):([0-5]\d):([0-5]\d(?:\.\d+)?)$', ['d', 'h', 'm', 's'])
               AS clock,
           try_strptime(regexp_extract(duur.value, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS moment
    FROM time_entries
)
SELECT entry_id, report_id, datum, persoon, taak, booked_at,
       round(1000000 * CASE
           WHEN duur.kind = 'timedelta' THEN try_cast(duur.value AS DECIMAL(24, 9))::DOUBLE
           WHEN duur.kind = 'time' AND regexp_full_match(duur.value, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               THEN epoch(try_cast(duur.value AS TIME))
           WHEN duur.kind = 'datetime' THEN epoch(moment) - epoch(date_trunc('month', moment))
           WHEN duur.kind = 'text' AND clock.h <> ''
               THEN try_cast('0' || clock.d AS DOUBLE) * 86400 + try_cast(clock.h AS DOUBLE) * 3600
                   + try_cast(clock.m AS DOUBLE) * 60 + try_cast(clock.s AS DOUBLE)
           WHEN duur.kind = 'text' AND regexp_full_match(text,
               '((\d+\.?\d*|\.\d+) *(h|min|m|s) *)+|PT([\d.]+H)?([\d.]+M)?([\d.]+S)?')
               THEN list_sum([
                   try_cast(term[:-2] AS DOUBLE) * CASE term[-1] WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END
                   FOR term IN regexp_extract_all(lower(text), '[\d.]+ *[hms]')
               ])
       END)::HUGEINT AS micros,
       coalesce(taak ILIKE '%ziek%', false) AS is_sick, coalesce(taak ILIKE '%verlof%', false) AS is_leave,
       coalesce(taak ILIKE '%overuren%' OR taak ILIKE '%overwerk%', false) AS is_overtime
FROM typed
