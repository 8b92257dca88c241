list_position(['Itumba', 'Icyi', 'Umuhindo', 'Urugaryi'], $1)
