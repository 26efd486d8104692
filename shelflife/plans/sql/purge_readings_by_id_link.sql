-- uses: judged_reading, reading_cutoff
SELECT CASE WHEN (reading_id <= (FROM reading_cutoff)) IS NOT TRUE THEN 'above_cutoff'
            WHEN reading_date IS NULL THEN 'undated'
            WHEN reading_date >= '2023-08-01' THEN 'recent'
            WHEN billed_by_id THEN 'billed'
            ELSE 'deleted' END AS outcome,
       count(*) AS readings, min(reading_id) AS min_reading_id, max(reading_id) AS max_reading_id
FROM judged_reading GROUP BY 1
