{{percent_over(avg(units_sold) FILTER $1; avg(units_sold) FILTER $2)}}
