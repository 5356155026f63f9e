-- uses: rolling_premium
SELECT * FROM rolling_premium
