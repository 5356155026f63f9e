"""Sales export cleansing and watchlist selection."""
