(sign($1) * (abs($1) // $2 + CASE WHEN 2 * (abs($1) % $2) > $2 THEN 1
                                  WHEN 2 * (abs($1) % $2) = $2 THEN (abs($1) // $2) % 2
                                  ELSE 0 END))::BIGINT
