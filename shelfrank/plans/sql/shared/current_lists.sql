SELECT * FROM served_lists
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY list_id DESC) = 1
