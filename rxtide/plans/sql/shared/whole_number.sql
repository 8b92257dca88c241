CASE WHEN {{number($1)}} = floor({{number($1)}}) THEN try_cast({{trimmed($1)}} AS BIGINT) END
