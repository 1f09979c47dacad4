-- uses: cached_history
SELECT * FROM cached_history
