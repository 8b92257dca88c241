CASE WHEN count(DISTINCT $1) FILTER ($2 IS NOT NULL) > 1 AND count(DISTINCT $2) FILTER ($1 IS NOT NULL) > 1
     THEN corr($1, $2) END
