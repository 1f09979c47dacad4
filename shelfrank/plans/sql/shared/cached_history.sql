-- uses: cache_entries
SELECT * FROM cache_entries WHERE pos <= 21
