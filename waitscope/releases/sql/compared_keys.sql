-- Every key of either release with both sides' figures, and its change if any.
SELECT
    key, period_sort_key, quarter_index, old_keys.figures AS was, new_keys.figures AS now,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
         WHEN was IS DISTINCT FROM now THEN 'revised' END AS change
FROM (WITH wait_release AS (SELECT * FROM prior_release) SELECT * FROM $key_figures) AS old_keys
FULL JOIN $key_figures AS new_keys USING (key, period_sort_key, quarter_index)
