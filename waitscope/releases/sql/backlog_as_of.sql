-- Each quarter's total backlog at the end of every day of corrections.
WITH revisions AS (
    SELECT *, make_timestamp(epoch_us(issued_at))::DATE AS issued_on FROM $usable_revisions
), published AS $key_figures, days AS (
    SELECT issued_on AS as_of_date, period_sort_key, count(*) AS revision_count FROM revisions GROUP BY ALL
), winners AS (
    SELECT days.*, key, if(change_type = 'upsert', waiting, NULL) AS waiting
    FROM days JOIN revisions USING (period_sort_key)
    WHERE issued_on <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, key ORDER BY issued_at DESC, revision_id DESC) = 1
), totals AS (
    SELECT period_sort_key, sum(figures.waiting)::BIGINT AS total FROM published GROUP BY ALL
)
SELECT
    as_of_date, period_sort_key, revision_count,
    coalesce(total, 0) AS published_waiting,
    (published_waiting + coalesce(sum(waiting), 0) - coalesce(sum(figures.waiting), 0))::BIGINT AS waiting_as_of
FROM winners
LEFT JOIN published USING (key, period_sort_key)
LEFT JOIN totals USING (period_sort_key)
GROUP BY as_of_date, period_sort_key, revision_count, total
