SELECT drop_key, shoe_key, release_date, retail_price, release_type, region FROM dim_drops
