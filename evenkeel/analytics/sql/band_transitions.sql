-- The band labels happen to sort from lightest to heaviest.
WITH months AS (
    SELECT person_id, date_trunc('month', ref_month)::DATE AS month_start, max(band) AS band
    FROM ${person_month} GROUP BY ALL)
SELECT later.month_start, coalesce(earlier.band, 'none') AS from_band, later.band AS to_band, count(*) AS people
FROM months later LEFT JOIN months earlier
  ON earlier.person_id = later.person_id AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
GROUP BY ALL
