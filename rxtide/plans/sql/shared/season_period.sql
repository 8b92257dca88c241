['March to May', 'June to August', 'September to November', 'December to February'][{{season_number($1)}}]
