CASE WHEN regexp_full_match({{trimmed($1)}}, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2})?')
      AND {{trimmed($1)}} >= '0001'
     THEN try_cast({{trimmed($1)}} AS TIMESTAMP) END
