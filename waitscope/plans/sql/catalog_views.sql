-- What the fact table and the views hold for each year, after each of the two releases is loaded.
SELECT 'prior' AS release_name, *
FROM (WITH wait_release AS (SELECT * FROM prior_release) SELECT * FROM $yearly_contents)
UNION ALL SELECT 'new', * FROM $yearly_contents
