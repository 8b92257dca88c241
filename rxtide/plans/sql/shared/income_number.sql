coalesce(list_position(['low', 'medium', 'higher', 'high'], $1), 2)
