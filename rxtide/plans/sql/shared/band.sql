CASE WHEN $1 IS NOT NULL THEN 1 + len(list_filter($2, lambda edge: edge < $1)) END
