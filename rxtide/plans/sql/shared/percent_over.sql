($1 / nullif($2, 0) - 1) * 100
