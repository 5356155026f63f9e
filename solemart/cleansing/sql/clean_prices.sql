WITH residues AS (
    SELECT row_id, unnest(['sale', 'retail']) AS kind,
           regexp_replace(unnest([sale_price, retail_price]), '[^0-9.]', '', 'g') AS residue
    FROM sales_export
), prices AS (
    SELECT row_id, kind,
           CASE WHEN coalesce(residue, '') = '' THEN 'blank'
                WHEN NOT regexp_full_match(residue, '\d+\.?\d*|\.\d+') THEN 'malformed'
                WHEN TRY_CAST(residue AS DECIMAL(10, 2)) IS NULL THEN 'overflow'
                ELSE 'ok'
           END AS status,
           CASE WHEN status = 'ok' THEN TRY_CAST(residue AS DECIMAL(10, 2)) END AS price
    FROM residues
)
SELECT row_id, sale.price AS sold_price, sale.status AS sale_status,
       retail.price AS retail_price, retail.status AS retail_status
FROM prices AS sale JOIN prices AS retail USING (row_id)
WHERE sale.kind = 'sale' AND retail.kind = 'retail'
