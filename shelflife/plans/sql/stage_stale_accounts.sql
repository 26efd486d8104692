-- uses: stale_account
SELECT *, 'No activity for > 7 years, definitive move-out date exists' AS reason FROM stale_account
