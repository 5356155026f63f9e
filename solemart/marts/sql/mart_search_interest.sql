SELECT shoe_key, search_term, point_date, interest, geo
FROM fact_search_interest JOIN dim_shoes USING (shoe_key)
