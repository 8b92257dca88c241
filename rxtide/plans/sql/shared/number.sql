CASE WHEN regexp_full_match({{trimmed($1)}}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast({{trimmed($1)}} AS DOUBLE))
     THEN try_cast({{trimmed($1)}} AS DOUBLE) END
