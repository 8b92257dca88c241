WITH prices AS (
    SELECT pharmacy_name, drug_id, greatest(round_even(100 * price_per_unit, 0), 1)::BIGINT AS unit_cents
    FROM {{sales}}
    WHERE sale_date IS NOT NULL AND price_per_unit > 0
    QUALIFY row_number() OVER (PARTITION BY pharmacy_name, drug_id ORDER BY sale_date DESC, row_id DESC) = 1
), orders AS (
    SELECT pharmacy_name, drug_id, work_rank, priority, restock_needed, unit_cents,
           restock_needed * unit_cents AS order_cents
    FROM {{restock_worklist}} LEFT JOIN prices USING (pharmacy_name, drug_id)
    WHERE restock_needed > 0
), in_line AS (
    SELECT *, greatest(sum(order_cents) OVER () // 2 - sum(order_cents) OVER (ORDER BY work_rank) + order_cents, 0)
              AS money_left
    FROM orders
)
SELECT * EXCLUDE (money_left),
       least(coalesce(money_left // unit_cents, 0), restock_needed)::BIGINT AS funded_units,
       coalesce(funded_units * unit_cents, 0) AS spent_cents,
       CASE WHEN unit_cents IS NULL THEN 'unpriced' WHEN funded_units = 0 THEN 'unfunded'
            WHEN funded_units < restock_needed THEN 'partial' ELSE 'full' END AS status
FROM in_line
