SELECT shoe_key, release_date, retail_price, release_type
FROM dim_drops
QUALIFY row_number() OVER (PARTITION BY shoe_key ORDER BY release_date, drop_key) = 1
