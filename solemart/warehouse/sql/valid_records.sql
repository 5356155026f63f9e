-- uses: checked_records
SELECT * FROM checked_records
WHERE NOT (missing_required OR negative_price OR long_currency OR bad_interest)
