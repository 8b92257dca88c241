SELECT * FROM {{sales}} WHERE units_sold IS NOT NULL
