-- uses: family_members
SELECT product_id, min(member) AS family_id, count(*) AS family_size
FROM family_members
GROUP BY ALL
