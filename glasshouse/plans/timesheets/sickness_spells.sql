-- uses: timed_entries
WITH days AS (
    SELECT persoon, datum, coalesce(sum(micros), 0) AS total,
           lag(datum) OVER (PARTITION BY persoon ORDER BY datum) AS before
    FROM timed_entries WHERE is_sick AND persoon IS NOT NULL AND datum IS NOT NULL
    GROUP BY persoon, datum
), numbered AS (
    SELECT *, count(*) FILTER (
        before IS NULL OR len([gap FOR gap IN range(1, datum - before) IF isodow(before + gap::INT) <= 5]) > 0
    ) OVER (PARTITION BY persoon ORDER BY datum) AS spell
    FROM days
)
SELECT persoon, min(datum) AS first_day, max(datum) AS last_day, spell::INT AS spell_no, count(*)::INT AS sick_days,
       sum(total) / 3.6e9 AS hours
FROM numbered GROUP BY persoon, spell
