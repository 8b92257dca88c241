CASE WHEN $1 IN ('M01AB', 'M01AE', 'N02BA') THEN coalesce([1.1, 0.9, 1.2, 1.0][{{season_number($2)}}], 1.0)
     ELSE {{training_multiplier($1; $2)}} END
