-- uses: judged_reading
SELECT * FROM judged_reading WHERE is_old AND NOT billed
