SELECT interest_key, shoe_key, point_date, interest, geo FROM fact_search_interest
