SELECT list_transform(range(1, $2), lambda share: sorted[(len(sorted) - 1) * share // $2 + 1])
FROM (SELECT list(x ORDER BY x) AS sorted FROM $1 AS numbers(x) WHERE x IS NOT NULL)
