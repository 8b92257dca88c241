SELECT pharmacy_name, drug_id,
       row_number() OVER (ORDER BY list_position(['URGENT', 'HIGH', 'MEDIUM', 'LOW'], priority), restock_needed DESC,
                                   pharmacy_name, drug_id) AS work_rank,
       priority, restock_needed, current_stock, days_supply_remaining,
       priority = 'URGENT' AND work_rank <= 10 AS is_top_urgent
FROM {{restock_recent}}
