-- uses: market_kpis, sale_date_bounds
SELECT * FROM market_kpis POSITIONAL JOIN sale_date_bounds
