coalesce(list_position(['low', 'medium', 'high'], $1), 2)
