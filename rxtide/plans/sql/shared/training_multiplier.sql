coalesce((CASE WHEN $1 IN ('M01AE', 'N02BA', 'N02BE', 'N02BB') THEN [1.3, 0.8, 1.4, 1.1]
               WHEN $1 IN ('N05B', 'N05C') THEN [1.0, 1.0, 1.0, 1.2]
               WHEN $1 IN ('R03', 'R06') THEN [1.5, 0.7, 1.6, 1.1] END)[{{season_number($2)}}], 1.0)
