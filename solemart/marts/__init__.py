"""The models built on the warehouse: staging views, enriched sales and the three marts."""
