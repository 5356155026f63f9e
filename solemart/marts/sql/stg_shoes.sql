SELECT shoe_key, search_term, brand, silhouette, model_name, colorway,
       coalesce(gender, 'unknown') AS gender
FROM dim_shoes
